"""Score quotes for anomalous trading with a classifier trained on human-labelled data."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from quotekeep.analytics.series import filter_keyed_quotes, prior_close, rows_before
from quotekeep.errors import EmptyInputError
from quotekeep.functions.conditions import is_finite
from quotekeep.schema import ITEM, KEY

BASELINE_DAYS = 20
_MEASURES = ("move", "range", "volume")
# Added to moves and ranges so that a small value after a low-volatility month does not produce an extreme ratio.
_MEASURE_OFFSET = 0.005
_TYPICAL_MAGNITUDE = 0.025


def build_quote_features(quotes: DataFrame) -> DataFrame:
    """Build features from each quote's move and range, and how far these and its volume exceed a rolling baseline.

    The baseline uses only the item's earlier quotes. Features that cannot be computed default to a neutral 0.
    """
    baseline_columns = {
        f"usual_{name}": avg(name).over(rows_before(BASELINE_DAYS))
        for name in _MEASURES
    }
    return (
        _with_measures(quotes)
        .withColumns(baseline_columns)
        .select(*KEY, _feature_vector())
    )


def compute_trading_baseline(quotes: DataFrame) -> DataFrame:
    """Compute each item's mean move, range and volume over its latest quotes, as a baseline for new ones."""
    recency_rank = row_number().over(Window.partitionBy(*ITEM).orderBy(desc("basdt")))
    latest = (
        _with_measures(quotes)
        .withColumn("age", recency_rank)
        .filter(col("age") <= BASELINE_DAYS)
    )
    return latest.groupBy(*ITEM).agg(
        *(avg(name).alias(f"usual_{name}") for name in _MEASURES)
    )


def build_incoming_features(quotes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``features`` to incoming quotes, using ``compute_trading_baseline`` output instead of the full history."""
    return (
        _with_measures(quotes)
        .join(baseline, list(ITEM), "left")
        .select(*quotes.columns, _feature_vector())
    )


def attach_labels(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the quotes whose non-null verdicts are unanimous, with ``label`` set to 1 for an anomaly."""
    unanimous_labels = (
        verdicts.groupBy(*KEY)
        .agg(avg(col("is_anomaly").cast("double")).alias("label"))
        .filter(col("label").isin(0.0, 1.0))
    )
    return features.join(unanimous_labels, list(KEY))


def train_classifier(examples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression model. ``examples`` is scanned more than once."""
    if examples.isEmpty():
        raise EmptyInputError("there are no labelled quotes to train on")
    # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    estimator.fit(examples.withColumn("features", array_to_vector("features"))).save(
        model_path
    )


def load_classifier(model_path: str) -> GeneralizedLinearRegressionModel:
    """Load a model saved by ``train_classifier``."""
    return GeneralizedLinearRegressionModel.load(model_path)


def score(
    features: DataFrame,
    model: GeneralizedLinearRegressionModel,
    output_col: str = "anomaly_score",
) -> DataFrame:
    """Add the predicted probability that each quote is an anomaly."""
    vectors = features.withColumn("_vector", array_to_vector("features"))
    return model.transform(
        vectors, {model.featuresCol: "_vector", model.predictionCol: output_col}
    ).drop("_vector")


def _with_measures(quotes: DataFrame) -> DataFrame:
    reported_move = when(is_finite("fltrt"), col("fltrt") / 100)
    return filter_keyed_quotes(quotes).withColumns(
        {
            "move": F.abs(coalesce(try_divide("vs", prior_close()), reported_move))
            + _MEASURE_OFFSET,
            "range": F.abs(log("hipr") - log("lopr")) + _MEASURE_OFFSET,
            "volume": coalesce(log("trqu"), log("trprc") - log("clpr")),
        }
    )


def _feature_vector() -> Column:
    magnitudes = [
        _clip_excess(log(col(name) / _TYPICAL_MAGNITUDE)) for name in ("move", "range")
    ]
    excesses = [
        _clip_excess(log(name) - log(f"usual_{name}")) for name in ("move", "range")
    ]
    excesses.append(_clip_excess(col("volume") - col("usual_volume")))
    # Hinge features let the linear model change slope for values well above the baseline.
    hinges = [greatest(excess - 0.5, lit(0.0)) for excess in excesses]
    return array(*magnitudes, *excesses, *hinges).alias("features")


def _clip_excess(excess: Column) -> Column:
    return least(greatest(coalesce(excess, lit(0.0)), lit(-3.0)), lit(3.0))
