"""Momentum backtest: portfolios formed on the previous month's return and rebalanced monthly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    product,
    struct,
    when,
)

from quotekeep.analytics import series
from quotekeep.operators.joins import broadcast_if_small
from quotekeep.operators.sequencing import apply_ordered_by_key
from quotekeep.schema import ITEM
from quotekeep.workspace import checkpoint_df

_MARKET_MONTH = ["mrktctg", "month_start"]


def build_momentum_portfolios(quotes: DataFrame, num_portfolios: int = 10) -> DataFrame:
    """Compute member and entrant counts, gross return and cumulative growth per market, month and portfolio.

    Portfolio 1 holds the previous month's worst performers. A member with no quotes in the holding month
    keeps its value instead of being dropped, which avoids look-ahead bias.
    """
    gross_return = product(col("clpr") / series.prior_close()).alias("ratio")
    # Checkpoint to keep ranks consistent: a floating-point product depends on the order of its factors.
    monthly_returns = checkpoint_df(
        series.compute_daily_returns(quotes)
        .groupBy(*ITEM, series.month_start())
        .agg(gross_return)
    )
    item_counts = broadcast_if_small(
        monthly_returns.groupBy(*_MARKET_MONTH).agg(count("*").alias("items"))
    )
    order_by = [asc("signal"), asc("itmsnm")]
    signals = monthly_returns.withColumn("signal", F.round("ratio", 9))
    ranked = apply_ordered_by_key(
        signals,
        _MARKET_MONTH,
        lambda df, key, sequence_fn: sequence_fn(df, key, order_by),
    )
    portfolio_no = expr(f"int(1 + {num_portfolios:d} * (position - 1) div items)")
    members = ranked.join(item_counts, _MARKET_MONTH).withColumn(
        "portfolio_no", portfolio_no
    )

    item_window = Window.partitionBy(*ITEM).orderBy("month_start")
    holding_month = add_months("month_start", 1)
    membership = struct("month_start", "portfolio_no")
    is_retained = (
        lag(membership.withField("month_start", holding_month))
        .over(item_window)
        .eqNullSafe(membership)
    )
    holding_return = when(
        lead("month_start").over(item_window) == holding_month,
        lead("ratio").over(item_window),
    ).otherwise(1.0)
    holdings = members.withColumns(
        {"enters": ~is_retained, "earned": holding_return}
    ).withColumn("month_start", holding_month)
    portfolio_returns = holdings.groupBy(*_MARKET_MONTH, "portfolio_no").agg(
        count("*").alias("member_count"),
        count_if("enters").alias("entrant_count"),
        avg("earned").alias("month_ratio"),
    )
    growth = product("month_ratio").over(
        Window.partitionBy("mrktctg", "portfolio_no").orderBy("month_start")
    )
    return portfolio_returns.join(item_counts, _MARKET_MONTH, "semi").withColumn(
        "growth", growth
    )
