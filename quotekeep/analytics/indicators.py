"""Per-company trend and risk indicators. Each requires a single shuffle, partitioned by item."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    product,
    row_number,
    signum,
    sqrt,
    stddev_samp,
    when,
)

from quotekeep.analytics.series import (
    collect_item_arrays,
    item_date_window,
    compute_daily_returns,
    filter_priced_quotes,
    cumulative_item_window,
)
from quotekeep.functions.matrices import padded, unpad_matrix
from quotekeep.schema import ITEM, KEY
from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

TRADING_DAYS_PER_YEAR = 252
SMOOTHING_WEIGHTS = {"ema_12": 2 / 13, "ema_26": 2 / 27, "variance": 0.06}


def compute_moving_averages(
    quotes: DataFrame, window_sizes: tuple[int, ...] = (5, 20, 60)
) -> DataFrame:
    """Compute the moving average of the close for each window size, and flag crossovers of the first two.

    Window sums are differences of one exact running total, so the cost is independent of the window size
    and rounding error cannot cause a false crossover.
    """
    total = col("total")
    running_totals = filter_priced_quotes(quotes).withColumns(
        {
            "total": F.sum(col("clpr").cast("decimal(19,0)")).over(
                cumulative_item_window()
            ),
            "seen": row_number().over(item_date_window()),
        }
    )
    window_sums = running_totals.withColumns(
        {
            f"sum_{size}": when(
                col("seen") >= size,
                total - lag(total, size, 0).over(item_date_window()),
            )
            for size in window_sizes
        }
    )
    fast, slow = window_sizes[:2]
    spread_sign = signum(col(f"sum_{fast}") * slow - col(f"sum_{slow}") * fast)
    prev_spread_sign = lag(spread_sign).over(item_date_window())
    crossover = (
        when((spread_sign > 0) & (prev_spread_sign <= 0), "up")
        .when((spread_sign < 0) & (prev_spread_sign >= 0), "down")
        .otherwise("none")
    )
    averages = (
        (col(f"sum_{size}").cast("double") / size).alias(f"ma_{size}")
        for size in window_sizes
    )
    return window_sums.select(*KEY, "clpr", *averages, crossover.alias("crossing"))


def volatility(quotes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily returns and their annualised rolling standard deviation over ``window_size`` rows."""
    rolling_stddev = stddev_samp("daily_return").over(
        item_date_window().rowsBetween(1 - window_size, 0)
    )
    has_full_window = row_number().over(item_date_window()) >= window_size
    annualised = when(
        has_full_window, rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
    )
    return compute_daily_returns(quotes).select(
        *KEY, "daily_return", annualised.alias("volatility")
    )


def compute_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each item's cumulative growth factor and maximum drawdown."""
    return (
        compute_daily_returns(quotes)
        .withColumn(
            "wealth", product(1 + col("daily_return")).over(cumulative_item_window())
        )
        .withColumn(
            "peak", greatest(F.max("wealth").over(cumulative_item_window()), lit(1.0))
        )
        .groupBy(*ITEM)
        .agg(
            count("*").alias("day_count"),
            max_by("wealth", "basdt").alias("growth"),
            F.max(1 - col("wealth") / col("peak")).alias("max_drawdown"),
        )
    )


def compute_exponential_smoothing(quotes: DataFrame) -> DataFrame:
    """Compute exponential moving averages of the close and EWMA volatility over each item's full history.

    A window function cannot reference its own previous output, so the recurrence runs in NumPy,
    vectorized over a batch of items.
    """
    inputs = compute_daily_returns(quotes).withColumns(
        {"close": col("clpr").cast("double"), "variance": col("daily_return") ** 2}
    )
    series = collect_item_arrays(inputs, "close", "variance").select(
        *KEY, col("close").alias("ema_12"), col("close").alias("ema_26"), "variance"
    )
    return (
        series.mapInArrow(_smooth_batches, series.schema.toNullable())
        .select(*ITEM, inline(arrays_zip("basdt", *SMOOTHING_WEIGHTS)))
        .select(*KEY, "ema_12", "ema_26", sqrt("variance").alias("smoothed_volatility"))
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: batch[name] for name in KEY}
        for name, alpha in SMOOTHING_WEIGHTS.items():
            values, valid_mask = padded(batch[name])
            smoothed = np.ascontiguousarray(values.T)
            for day in range(1, len(smoothed)):
                smoothed[day] = alpha * smoothed[day] + (1 - alpha) * smoothed[day - 1]
            columns[name] = unpad_matrix(smoothed.T, valid_mask)
        yield pa.record_batch(columns)
