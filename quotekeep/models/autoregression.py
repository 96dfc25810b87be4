"""AR(1) models of daily returns: per-company fits and a monthly walk-forward backtest per market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
)

from quotekeep.analytics.series import (
    item_date_window,
    compute_daily_returns,
    month_start,
)
from quotekeep.schema import ITEM

MIN_PAIRS = 30


def fit_items(quotes: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model per item, and include the latest quote for forecasting."""
    fits = (
        _pairs(quotes)
        .groupBy(*ITEM)
        .agg(
            count("*").alias("pair_count"),
            regr_intercept("y", "x").alias("intercept"),
            regr_slope("y", "x").alias("slope"),
            F.max("basdt").alias("last_date"),
            max_by("clpr", "basdt").alias("last_close"),
            max_by("y", "basdt").alias("last_return"),
        )
    )
    return fits.filter((col("pair_count") >= MIN_PAIRS) & isnotnull("slope"))


def forecast_next_closes(fits: DataFrame) -> DataFrame:
    """Forecast each item's next closing price from its fitted model and latest quote."""
    growth = 1 + col("intercept") + col("slope") * col("last_return")
    return fits.withColumn("next_close", col("last_close") * growth).drop(
        "last_close", "last_return"
    )


def evaluate_walk_forward(quotes: DataFrame) -> DataFrame:
    """Refit each market's model on all earlier months, and compute its out-of-sample RMSE for each month.

    Both the fits and the errors are derived from monthly moments, so the whole backtest takes one pass.
    """
    monthly_stats = (
        _pairs(quotes)
        .groupBy("mrktctg", month_start())
        .agg(
            count("*").alias("n"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            var_pop("x").alias("var_x"),
            var_pop("y").alias("var_y"),
            covar_pop("x", "y").alias("covariance"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
        )
    )
    n, mean_x, mean_y, var_x, var_y, covariance = map(
        col, ("n", "mean_x", "mean_y", "var_x", "var_y", "covariance")
    )
    train_window = (
        Window.partitionBy("mrktctg")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    moments = {
        "x": mean_x,
        "y": mean_y,
        "xx": var_x + mean_x**2,
        "xy": covariance + mean_x * mean_y,
    }
    folds = monthly_stats.withColumns(
        {
            name: F.sum(n * moment).over(train_window) / F.sum(n).over(train_window)
            for name, moment in moments.items()
        }
        | {
            "train_pairs": F.sum(n).over(train_window),
            "varies": F.min("min_x").over(train_window)
            < F.max("max_x").over(train_window),
        }
    ).filter((col("train_pairs") >= MIN_PAIRS) & col("varies"))

    x, y, xx, xy = map(col, moments)
    slope = try_divide(xy - x * y, xx - x * x)
    bias = mean_y - y - slope * (mean_x - x)
    residual_variance = greatest(
        var_y - 2 * slope * covariance + slope**2 * var_x, lit(0.0)
    )
    return folds.select(
        "mrktctg",
        "month_start",
        "train_pairs",
        n.alias("test_pairs"),
        slope.alias("slope"),
        sqrt(residual_variance + bias**2).alias("model_rmse"),
        sqrt(var_y + mean_y**2).alias("naive_rmse"),
    )


def _pairs(quotes: DataFrame) -> DataFrame:
    """Pair each return ``y`` with the item's previous return ``x``."""
    lagged_return = lag("daily_return").over(item_date_window())
    pairs = compute_daily_returns(quotes).withColumns(
        {"x": lagged_return, "y": col("daily_return")}
    )
    return pairs.filter(isnotnull("x"))
