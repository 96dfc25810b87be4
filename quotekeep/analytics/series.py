"""Time-series helpers for the quotes of an item, which is identified by its name and market.

The warehouse holds one row per item and date. An item's series is therefore bounded by the length of the
calendar, so per-item windows and arrays stay small regardless of the number of items.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    explode,
    get,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    product,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_subtract,
    when,
)

from quotekeep.functions.conditions import all_not_null
from quotekeep.schema import ITEM, KEY


def item_date_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by date."""
    return Window.partitionBy(*ITEM).orderBy("basdt")


def cumulative_item_window() -> WindowSpec:
    """Return a window over an item's rows up to and including the current row."""
    return item_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before(count: int) -> WindowSpec:
    """Return a window over an item's previous ``count`` rows, excluding the current row."""
    return item_date_window().rowsBetween(-count, -1)


def month_start() -> Column:
    """Return the quote date truncated to the first day of its month."""
    return trunc("basdt", "month").alias("month_start")


def filter_keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quotes whose key columns (item and date) are all non-null."""
    return quotes.filter(all_not_null(*KEY))


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quotes with a non-null key and a positive close."""
    return filter_keyed_quotes(quotes).filter(col("clpr") > 0)


def prior_close() -> Column:
    """Derive the previous close from the quote's own price change, so it is already split-adjusted."""
    overflow_fallback = col("clpr").cast("double") - col("vs")
    return coalesce(try_subtract("clpr", "vs").cast("double"), overflow_fallback)


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Keep the priced quotes with a positive previous close and add their ``daily_return``."""
    valid_quotes = filter_priced_quotes(quotes).filter(col("clpr") > col("vs"))
    return valid_quotes.withColumn("daily_return", try_divide("vs", prior_close()))


def build_trading_calendar(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote date with its ``day_no`` and the previous and next trading dates.

    The result has at most one row per calendar day, so it is marked for broadcast.
    """
    days, day_no = col("days"), col("day_no")
    calendar = (
        quotes.agg(sort_array(collect_set("basdt")).alias("days"))
        .select(days, posexplode(days).alias("day_no", "basdt"))
        .select(
            "basdt",
            day_no,
            get(days, day_no - 1).alias("prior_date"),
            get(days, day_no + 1).alias("next_date"),
        )
    )
    return broadcast(calendar)


def collect_item_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per item, collecting ``basdt`` and each of ``columns`` into date-ordered arrays."""
    series = sort_array(collect_list(struct("basdt", *columns))).alias("series")
    arrays = (col("series")[column].alias(column) for column in ("basdt", *columns))
    return df.groupBy(*ITEM).agg(series).select(*ITEM, *arrays)


def build_price_series(quotes: DataFrame) -> DataFrame:
    """Collect each item's full history of closes and volumes into one row, as input for time-series models."""
    return collect_item_arrays(filter_priced_quotes(quotes), "clpr", "trqu").select(
        *ITEM,
        element_at("basdt", 1).alias("first_date"),
        element_at("basdt", -1).alias("last_date"),
        size("basdt").cast("long").alias("quote_count"),
        col("basdt").alias("dates"),
        col("clpr").alias("closes"),
        col("trqu").alias("volumes"),
    )


def forward_fill_series(quotes: DataFrame) -> DataFrame:
    """Return a row for every trading date from an item's first quote to its last, forward-filling the close."""
    calendar = build_trading_calendar(quotes)
    fill_end_day = coalesce(lead("day_no").over(item_date_window()) - 1, col("day_no"))
    expanded = (
        filter_priced_quotes(quotes)
        .join(calendar, "basdt")
        .withColumn("days", sequence("day_no", fill_end_day))
        .select(
            *ITEM,
            col("basdt").alias("quoted_on"),
            "clpr",
            "trqu",
            explode("days").alias("day_no"),
        )
    )
    is_filled = col("quoted_on") < col("basdt")
    return expanded.join(calendar, "day_no").select(
        *KEY,
        "quoted_on",
        "clpr",
        when(is_filled, 0).otherwise(col("trqu")).alias("trqu"),
        is_filled.alias("is_filled"),
    )


def build_ohlcv_bars(
    quotes: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Build OHLCV bars per item and period, ignoring the zero prices reported on halted days."""
    open_price, high_price, low_price = (
        when(col(name) > 0, col(name)) for name in ("mkp", "hipr", "lopr")
    )
    period_structs = (
        struct(
            lit(period).alias("period_kind"),
            trunc("basdt", period).alias("period_start"),
        )
        for period in periods
    )
    return (
        filter_priced_quotes(quotes)
        .select("*", inline(array(*period_structs)))
        .groupBy(*ITEM, "period_kind", "period_start")
        .agg(
            F.count("*").alias("day_count"),
            min_by(open_price, when(open_price.isNotNull(), col("basdt"))).alias(
                "open_price"
            ),
            F.max(high_price).alias("high_price"),
            F.min(low_price).alias("low_price"),
            max_by("clpr", "basdt").alias("close_price"),
            F.sum("trqu").alias("volume"),
            F.sum("trprc").alias("traded_value"),
        )
    )


def adjust_for_splits(quotes: DataFrame) -> DataFrame:
    """Back-adjust closes for splits, which are detected when the listed share count at least doubles or halves."""
    shares = when(col("lstgstcnt") > 0, col("lstgstcnt"))
    prev_shares = col("shares_before")
    preceding_window = item_date_window().rowsBetween(Window.unboundedPreceding, -1)
    # Sort descending so that the frame grows one row at a time and the product is computed incrementally.
    following_window = (
        Window.partitionBy(*ITEM)
        .orderBy(desc("basdt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_split = (
        (shares - prev_shares >= prev_shares) | (prev_shares - shares >= shares)
    ).eqNullSafe(True)
    factor = coalesce(
        product(when(is_split, prev_shares / shares)).over(following_window), lit(1.0)
    )
    return (
        filter_priced_quotes(quotes)
        .withColumn(
            "shares_before", last(shares, ignorenulls=True).over(preceding_window)
        )
        .select(*KEY, "clpr", is_split.alias("is_split"), factor.alias("factor"))
        .withColumn("adjusted_close", col("clpr") * col("factor"))
    )
