"""Stock-level and market-level analytics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotekeep.analytics import (
    comovement,
    indicators,
    markets,
    momentum,
    peers,
    series,
    sketches,
)
from quotekeep.plans.common import history, raw_records, stored


def item_series_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each company's history into arrays, partitioned by market and clustered by name.

    Time-series queries can then read one row per company instead of scanning every date partition.
    """
    # Partition paths cannot distinguish an empty string from null, so partition by a copy of the column.
    series_df = series.build_price_series(history(spark, folder)).withColumn(
        "market", col("mrktctg")
    )
    return stored(
        series_df, "series", partition_by=("market",), cluster_by=("itmsnm",)
    ).drop("market")


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build weekly and monthly OHLCV bars for each company.

    Zero prices on halted days are excluded so they are not reported as the period's low.
    """
    return series.build_ohlcv_bars(history(spark, folder))


def split_adjusted_close(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust historical closing prices for splits and reverse splits.

    Prices are restated on the current share basis to be comparable across years. The latest close is unchanged.
    """
    return series.adjust_for_splits(history(spark, folder))


def filled_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Align each company's series to the trading calendar, forward-filling the close over gaps.

    Intended for methods that need evenly spaced observations. Filled days are flagged and have zero volume.
    """
    return series.forward_fill_series(history(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 5-, 20- and 60-day moving averages of each company's close and flag crossovers.

    A crossover of the 5- and 20-day averages is a common trend reversal signal.
    """
    return indicators.compute_moving_averages(history(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns and annualised volatility over each company's last 20 quotes.

    Returns are derived from the reported price change, so splits and missing days cause no spurious jumps.
    """
    return indicators.volatility(history(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's compounded growth and maximum drawdown.

    Together they summarise the return and downside risk of holding the stock.
    """
    return indicators.compute_drawdowns(history(spark, folder))


def exponential_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of the close and EWMA volatility over each company's full history.

    Recent days get the most weight, so these react faster than simple averages and have no hard window cutoff.
    """
    return indicators.compute_exponential_smoothing(history(spark, folder))


def market_turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quote count, company count, volume and traded value by market and month, with subtotals.

    ``grain`` distinguishes subtotals from groups with a null market or date. All aggregates are exact.
    """
    return markets.compute_turnover_rollup(history(spark, folder))


def market_cap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted daily index per market.

    Each daily ratio holds share counts constant, so listings, delistings and splits do not move the index.
    """
    return markets.compute_cap_weighted_index(history(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count advancers, decliners, halted stocks and new highs per market and day.

    Breadth shows whether a move was market-wide or driven by the largest constituents.
    """
    return markets.compute_market_breadth(history(spark, folder))


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten gainers, losers and most traded companies per market and day.

    Ties are broken by name so the ranking is deterministic.
    """
    return markets.rank_top_movers(history(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's beta against its own market.

    A beta above 1 means the stock amplifies market moves. Requires at least 30 daily returns per company.
    """
    return markets.compute_betas(history(spark, folder))


def most_traded_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return correlation matrix of the 200 most traded companies.

    Each pair is measured over its overlapping dates. Pairs with fewer than 30 are excluded.
    """
    return comovement.compute_most_traded_correlations(history(spark, folder))


def return_common_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's loading on the dominant common factor in returns.

    ``explained_share`` is the fraction of total variance explained by that factor.
    """
    return comovement.compute_factor_loadings(history(spark, folder))


def momentum_portfolio_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest decile portfolios per market, ranked by prior-month return, rebalanced monthly and compounded.

    Portfolio 10 consistently outperforming portfolio 1 indicates a momentum effect.
    """
    return momentum.build_momentum_portfolios(history(spark, folder))


def approx_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's five nearest neighbours by daily return similarity.

    These peers can serve as hedges or benchmarks. The search is approximate, but similarity scores are exact.
    """
    return peers.find_similar_items(history(spark, folder))


def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct company and quote counts per market and month from persisted daily sketches.

    Sketches can be merged over any date range without rescanning the records.
    """
    sketches_df = stored(
        sketches.daily_sketches(raw_records(spark, folder)), "daily_sketches"
    )
    return sketches.estimate_distinct_counts(sketches_df)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily changes per market and month.

    The tail quantiles give thresholds for extreme moves without a full sort of the market's quotes.
    """
    return sketches.compute_change_quantiles(history(spark, folder))


def approx_most_reloaded(spark: SparkSession, folder: str) -> DataFrame:
    """Find names and dates that make up roughly 1% or more of the raw feed, with estimated counts.

    These heavy hitters point to retries and duplicates that waste fetches and skew shuffles.
    """
    return sketches.find_frequent_values(
        raw_records(spark, folder), ("itmsnm", "basdt")
    )
