"""Market-level analytics.

The data can be heavily skewed towards one market. Quotes are therefore always pre-aggregated to one row
per market and day, or limited to the top N within each task, before they are shuffled by market.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    grouping_id,
    lit,
    product,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from quotekeep.analytics import series
from quotekeep.functions.conditions import is_finite, varies
from quotekeep.operators.joins import broadcast_if_small
from quotekeep.schema import ITEM, KEY

MARKET_DAY = ("mrktctg", "basdt")
# Bound on the floating-point error that summation order causes in a mean, relative to the returns' magnitude.
_ROUNDING_TOLERANCE = 1e-13


def compute_cap_weighted_index(
    quotes: DataFrame, base_level: float = 1000.0
) -> DataFrame:
    """Compute a chain-linked, cap-weighted index per market.

    Each daily ratio values the same share counts at the current close and at the prior close.
    """
    shares = col("lstgstcnt").cast("double")
    daily_ratios = (
        series.compute_daily_returns(quotes)
        .filter(col("lstgstcnt") > 0)
        .groupBy(*MARKET_DAY)
        .agg(
            count("*").alias("member_count"),
            (F.sum(col("clpr") * shares) / F.sum(series.prior_close() * shares)).alias(
                "day_ratio"
            ),
        )
    )
    return daily_ratios.withColumn(
        "index_level",
        base_level * product("day_ratio").over(_cumulative_market_window()),
    )


def compute_market_breadth(quotes: DataFrame, high_lookback: int = 60) -> DataFrame:
    """Count advancing, declining, unchanged and halted items, and new highs, per market and day.

    A new high is a close above the item's previous ``high_lookback`` closes.
    """
    is_new_high = (row_number().over(series.item_date_window()) > high_lookback) & (
        col("clpr") > F.max("clpr").over(series.rows_before(high_lookback))
    )
    daily_counts = (
        series.filter_priced_quotes(quotes)
        .withColumn("is_new_high", is_new_high)
        .groupBy(*MARKET_DAY)
        .agg(
            count_if(col("vs") > 0).alias("advancers"),
            count_if(col("vs") < 0).alias("decliners"),
            count_if(col("vs") == 0).alias("unchanged"),
            count_if(col("trqu") == 0).alias("halted"),
            count_if("is_new_high").alias("new_highs"),
        )
    )
    advance_decline_line = F.sum(col("advancers") - col("decliners")).over(
        _cumulative_market_window()
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def rank_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers, losers and most traded items per market and day."""
    change_rate = when(is_finite("fltrt"), col("fltrt"))
    traded_value = col("trprc")
    list_name = col("list_name")
    list_names = array(
        when(change_rate > 0, "gainers").when(change_rate < 0, "losers"),
        when(traded_value > 0, "most_traded"),
    )
    rank_window = Window.partitionBy("basdt", "mrktctg", list_name).orderBy(
        when(list_name != "most_traded", F.abs("fltrt")).desc(),
        when(list_name == "most_traded", traded_value).desc(),
        "itmsnm",
    )
    return (
        series.filter_keyed_quotes(quotes)
        .select(*KEY, "fltrt", traded_value, explode(list_names).alias("list_name"))
        .filter(list_name.isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("basdt", "mrktctg", list_name, "place", "itmsnm", "fltrt", traded_value)
    )


def compute_betas(quotes: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each item's beta and correlation against the equal-weighted return of its market."""
    returns = series.compute_daily_returns(quotes).select(
        *KEY, col("daily_return").alias("own")
    )
    market_aggs = avg("own").alias("market"), avg(F.abs("own")).alias("size")
    market_returns = broadcast_if_small(returns.groupBy(*MARKET_DAY).agg(*market_aggs))
    market_varies = F.max("market") - F.min("market") > _ROUNDING_TOLERANCE * F.max(
        "size"
    )
    moments = (
        returns.join(market_returns, list(MARKET_DAY))
        .groupBy(*ITEM)
        .agg(
            count("*").alias("day_count"),
            when(varies("own"), covar_pop("own", "market"))
            .otherwise(0.0)
            .alias("covariance"),
            when(varies("own"), var_pop("own")).alias("own_variance"),
            when(market_varies, var_pop("market")).alias("market_variance"),
        )
    )
    stddev_product = sqrt(col("own_variance") * col("market_variance"))
    return moments.filter(col("day_count") >= min_days).select(
        *ITEM,
        "day_count",
        try_divide("covariance", "market_variance").alias("beta"),
        try_divide("covariance", stddev_product).alias("correlation"),
    )


def compute_turnover_rollup(quotes: DataFrame) -> DataFrame:
    """Aggregate quote count, distinct names, volume and traded value by market and month, with all subtotals."""
    volume, traded_value = (
        col(name).cast("decimal(38,0)") for name in ("trqu", "trprc")
    )
    item_totals = quotes.groupBy("mrktctg", series.month_start(), "itmsnm").agg(
        count("*").alias("quotes"),
        F.sum(volume).alias("volume"),
        F.sum(traded_value).alias("value"),
    )
    measures = (
        coalesce(F.sum("quotes"), lit(0)).alias("quote_count"),
        count_distinct("itmsnm").alias("name_count"),
        F.sum("volume").alias("volume"),
        F.sum("value").alias("traded_value"),
    )
    grain = lit(["market_month", "market", "month"])[grouping_id().cast("int")].alias(
        "grain"
    )
    group_cols = ["mrktctg", "month_start"]
    subtotals = item_totals.groupingSets(
        [group_cols, ["mrktctg"], ["month_start"]], *group_cols
    ).agg(grain, *measures)
    # Compute the grand total separately, because a grouping set would produce no row for empty input.
    rollup = subtotals.unionByName(
        item_totals.agg(lit("total").alias("grain"), *measures),
        allowMissingColumns=True,
    )
    return rollup.select(
        "grain", *group_cols, "quote_count", "name_count", "volume", "traded_value"
    )


def _cumulative_market_window() -> WindowSpec:
    return (
        Window.partitionBy("mrktctg")
        .orderBy("basdt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
