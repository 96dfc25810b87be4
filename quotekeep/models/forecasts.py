"""Next-day forecasts from a single linear model pooled across all companies.

Features use only an item's earlier rows, which prevents look-ahead bias.
"""

from datetime import date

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
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
)

from quotekeep.analytics.series import (
    item_date_window,
    compute_daily_returns,
    filter_keyed_quotes,
    rows_before,
)
from quotekeep.errors import EmptyInputError
from quotekeep.schema import KEY
from quotekeep.workspace import checkpoint_df

MIN_HISTORY_ROWS = 20
# Larger daily moves are treated as bad quotes and clipped so that they do not distort the fit.
RETURN_LIMIT = 0.3
# Shrinks an item's autocorrelation towards zero, by half when its squared returns sum to this value.
_AUTOCORRELATION_PRIOR = 0.02


def clipped_return() -> Column:
    """Return the daily return clipped to ``[-RETURN_LIMIT, RETURN_LIMIT]``."""
    return least(greatest("daily_return", lit(-RETURN_LIMIT)), lit(RETURN_LIMIT))


def return_examples(quotes: DataFrame) -> DataFrame:
    """Build examples that predict a return from its lag, both unweighted and weighted by the item's autocorrelation."""
    label = col("label")
    lagged_return = col("last")
    history_window = item_date_window().rowsBetween(Window.unboundedPreceding, -1)
    autocorrelation = F.sum(label * lagged_return).over(history_window) / (
        F.sum(lagged_return * lagged_return).over(history_window)
        + _AUTOCORRELATION_PRIOR
    )
    labelled_df = (
        compute_daily_returns(quotes)
        .withColumn("label", clipped_return())
        .withColumn("last", lag(label).over(item_date_window()))
    )
    return _build_examples(
        labelled_df,
        "daily_return",
        lagged_return,
        coalesce(autocorrelation * lagged_return, lit(0.0)),
    )


def volume_examples(quotes: DataFrame) -> DataFrame:
    """Build examples that predict log volume from its lag and its trailing weekly, monthly and all-time means."""
    labelled_df = (
        filter_keyed_quotes(quotes)
        .filter(col("trqu") > 0)
        .withColumn("label", log("trqu"))
    )
    windows = (
        *map(rows_before, (1, 5, 20)),
        item_date_window().rowsBetween(Window.unboundedPreceding, -1),
    )
    return _build_examples(
        labelled_df, "label", *(avg("label").over(window) for window in windows)
    )


def train(examples: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit a least-squares model on the examples dated before ``cutoff``, and save it."""
    train_df = examples.filter(col("basdt") < cutoff)
    if train_df.isEmpty():
        raise EmptyInputError(f"there are no examples before {cutoff} to train on")
    # Unlike LinearRegression, this avoids a second pass to compute an unused training summary.
    GeneralizedLinearRegression(family="gaussian", regParam=1e-6).fit(train_df).save(
        model_path
    )


def predict(examples: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Return ``actual`` and ``prediction`` from ``start_date`` onwards, for items with enough history."""
    eligible_df = examples.filter(
        (col("basdt") >= start_date) & (col("earlier_rows") >= MIN_HISTORY_ROWS)
    )
    return (
        GeneralizedLinearRegressionModel.load(model_path)
        .transform(eligible_df)
        .select(*KEY, "actual", "prediction")
    )


def predict_out_of_sample(
    examples: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on the examples before ``cutoff`` and predict the rest, computing the features only once."""
    examples = checkpoint_df(examples)
    train(examples, cutoff, model_path)
    return predict(examples, cutoff, model_path)


def _build_examples(
    labelled_df: DataFrame, actual_col: str, *features: Column
) -> DataFrame:
    examples = labelled_df.select(
        *KEY,
        "label",
        col(actual_col).alias("actual"),
        (row_number().over(item_date_window()) - 1).alias("earlier_rows"),
        array(*features).alias("features"),
    )
    return examples.filter(col("earlier_rows") > 0).withColumn(
        "features", array_to_vector("features")
    )
