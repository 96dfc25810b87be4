"""Unsupervised outlier detection using per-market Mahalanobis distance over return, range and turnover."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    log,
    stddev_samp,
    try_divide,
    when,
)

from quotekeep.analytics.series import compute_daily_returns
from quotekeep.functions.conditions import varies
from quotekeep.schema import KEY

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
DISTANCE_LIMIT = 16.27
_FEATURES = ("move", "range", "turnover")
_FEATURE_PAIRS = {"_".join(pair): pair for pair in combinations(_FEATURES, 2)}
# A correlation matrix with a smaller determinant is numerically singular.
_SINGULARITY_THRESHOLD = 1e-12


def fit_market_models(quotes: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute feature means, standard deviations and correlations per market.

    Markets with fewer than ``min_rows`` rows or a singular correlation matrix are excluded.
    """
    correlations = (
        try_divide(
            covar_samp(a, b),
            when(varies(a) & varies(b), stddev_samp(a) * stddev_samp(b)),
        ).alias(name)
        for name, (a, b) in _FEATURE_PAIRS.items()
    )
    market_stats = (
        _build_features(quotes)
        .groupBy("mrktctg")
        .agg(
            count("*").alias("row_count"),
            *(avg(name).alias(f"{name}_mean") for name in _FEATURES),
            *(stddev_samp(name).alias(f"{name}_deviation") for name in _FEATURES),
            *correlations,
        )
    )
    xy, xz, yz = map(col, _FEATURE_PAIRS)
    models = market_stats.withColumn(
        "determinant", 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    )
    return models.filter(
        (col("row_count") >= min_rows) & (col("determinant") > _SINGULARITY_THRESHOLD)
    )


def find_outlier_quotes(
    quotes: DataFrame, models: DataFrame, threshold: float = DISTANCE_LIMIT
) -> DataFrame:
    """Return the quotes whose squared Mahalanobis distance under their market's model exceeds ``threshold``."""
    x, y, z = (
        (col(name) - col(f"{name}_mean")) / col(f"{name}_deviation")
        for name in _FEATURES
    )
    xy, xz, yz = map(col, _FEATURE_PAIRS)
    # Invert the correlation matrix in closed form: cofactors divided by the determinant.
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    distance = (squared_terms + 2 * cross_terms) / col("determinant")
    scored_df = (
        _build_features(quotes)
        .join(models, "mrktctg")
        .select(*KEY, distance.alias("distance"))
    )
    return scored_df.filter(col("distance") > threshold)


def _build_features(quotes: DataFrame) -> DataFrame:
    high, low, volume, shares = map(col, ("hipr", "lopr", "trqu", "lstgstcnt"))
    return (
        compute_daily_returns(quotes)
        .filter((high >= low) & (low > 0) & (volume > 0) & (shares > 0))
        .select(
            *KEY,
            col("daily_return").alias("move"),
            log(try_divide(high, low)).alias("range"),
            log(try_divide(volume, shares)).alias("turnover"),
        )
    )
