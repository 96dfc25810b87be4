"""Data quality checks for stored quotes: rule violations, prior close mismatches and missing dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lag,
    median,
    sequence,
    signum,
    struct,
    try_subtract,
    weekday,
    when,
)

from quotekeep.analytics.series import (
    item_date_window,
    filter_keyed_quotes,
    filter_priced_quotes,
    build_trading_calendar,
)
from quotekeep.functions.conditions import all_not_null, is_finite
from quotekeep.schema import FIGURES, ITEM, KEY


def find_rule_violations(quotes_df: DataFrame) -> DataFrame:
    """Return one row per quote and violated rule. A rule that evaluates to null is not a violation."""
    close_price, open_price, high_price, low_price = (
        col(name) for name in ("clpr", "mkp", "hipr", "lopr")
    )
    is_out_of_range = (
        (close_price < low_price)
        | (close_price > high_price)
        | (open_price < low_price)
        | (open_price > high_price)
    )
    expected_market_cap = close_price.cast("decimal(19,0)") * col("lstgstcnt").cast(
        "decimal(19,0)"
    )
    rules = {
        "null_key": ~all_not_null(*KEY),
        "null_figure": ~all_not_null(*FIGURES),
        "close_not_positive": close_price <= 0,
        "negative_volume": col("trqu") < 0,
        "high_below_low": high_price < low_price,
        "outside_range": (col("trqu") > 0) & is_out_of_range,
        "sign_mismatch": is_finite("fltrt") & (signum("vs") * signum("fltrt") < 0),
        "market_value": col("mrkttotamt") != expected_market_cap,
    }
    violated_rule = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return quotes_df.select(*KEY, violated_rule.alias("rule_name")).filter(
        isnotnull("rule_name")
    )


def find_prior_close_mismatches(quotes_df: DataFrame) -> DataFrame:
    """Find quotes whose close minus the reported change differs from the previous trading date's close.

    The cause is a stale load, a missing day or, if ``shares_changed`` is true, probably a stock split.
    """
    calendar_df = build_trading_calendar(quotes_df).select("basdt", "day_no")
    previous_quote = lag(struct("day_no", "basdt", "clpr", "lstgstcnt")).over(
        item_date_window()
    )
    with_previous_df = (
        filter_priced_quotes(quotes_df)
        .join(calendar_df, "basdt")
        .withColumn("before", previous_quote)
    )
    shares_changed = (col("lstgstcnt") != col("before.lstgstcnt")).eqNullSafe(True)
    return (
        with_previous_df.filter(
            isnotnull("vs") & (col("before.day_no") == col("day_no") - 1)
        )
        .select(
            *KEY,
            col("before.basdt").alias("previous_date"),
            col("before.clpr").alias("stored_close"),
            try_subtract("clpr", "vs").alias("implied_close"),
            shares_changed.alias("shares_changed"),
        )
        .filter(~col("implied_close").eqNullSafe(col("stored_close")))
    )


def find_quote_gaps(quotes_df: DataFrame) -> DataFrame:
    """Find ranges of missing trading dates between consecutive quotes of each item."""
    previous_quote = lag(struct("day_no", "next_date")).over(item_date_window())
    return (
        filter_keyed_quotes(quotes_df)
        .join(build_trading_calendar(quotes_df), "basdt")
        .withColumn("before", previous_quote)
        .select(
            *ITEM,
            col("before.next_date").alias("gap_start"),
            col("prior_date").alias("gap_end"),
            (col("day_no") - col("before.day_no") - 1)
            .cast("long")
            .alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def find_backfill_candidates(
    quotes_df: DataFrame, min_count_ratio: float = 0.5
) -> DataFrame:
    """Find weekdays on which a market's quote count is below ``min_count_ratio`` times its median.

    There is no holiday calendar, so holidays are reported as ``missing``.
    """
    valid_df = quotes_df.filter(all_not_null("mrktctg", "basdt"))
    daily_counts_df = valid_df.groupBy("mrktctg", "basdt").agg(
        count("*").alias("row_count")
    )
    date_range = valid_df.agg(sequence(F.min("basdt"), F.max("basdt"))).scalar()
    expected_counts_df = (
        daily_counts_df.groupBy("mrktctg")
        .agg(median("row_count").alias("usual_count"))
        .withColumn("basdt", explode(date_range))
        .filter(weekday("basdt") < 5)
    )
    status = when(col("row_count") == 0, "missing").otherwise("thin")
    return (
        expected_counts_df.join(daily_counts_df, ["mrktctg", "basdt"], "left")
        .fillna({"row_count": 0})
        .filter(col("row_count") < min_count_ratio * col("usual_count"))
        .select("mrktctg", "basdt", "row_count", "usual_count", status.alias("status"))
    )
