"""Model training and inference on warehouse data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotekeep.models import (
    anomalies,
    autoregression,
    drift,
    forecasts,
    garch,
    lstm,
    outliers,
    segments,
)
from quotekeep.models.life_cycle import refresh_model_and_baseline
from quotekeep.models.registry import ModelRegistry
from quotekeep.operators.versions import newest
from quotekeep.plans.common import history, read_staged_quotes, stored
from quotekeep.schema import KEY
from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.table import Table
from quotekeep.streaming.replay import StreamReplay
from quotekeep.streaming.runner import Runner
from quotekeep.streaming.scoring import start_scoring_stream
from quotekeep.warehouse.history import union_versions
from quotekeep.warehouse.quotes import QUOTE_VERSIONS, quote_table
from quotekeep.workspace import Workspace, checkpoint_df

CUTOFF = date(2023, 9, 1)


def next_return_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on data before the cutoff and return actual and one-day-ahead predicted returns from then on.

    A single linear model covers all companies. It is saved, and predictions come from the reloaded model.
    """
    examples_df = forecasts.return_examples(history(spark, folder))
    predictions_df = forecasts.predict_out_of_sample(
        examples_df, cutoff, Workspace(spark).path("model")
    )
    return predictions_df.withColumnsRenamed(
        {"actual": "actual_return", "prediction": "predicted_return"}
    )


def volume_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on data before the cutoff and return actual and one-day-ahead predicted log volumes from then on.

    A single linear model covers all companies, with prior-day, weekly, monthly and all-time volume as features.
    """
    examples_df = forecasts.volume_examples(history(spark, folder))
    predictions_df = forecasts.predict_out_of_sample(
        examples_df, cutoff, Workspace(spark).path("model")
    )
    return predictions_df.withColumnsRenamed(
        {"actual": "log_volume", "prediction": "predicted_log_volume"}
    )


def lstm_close_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Train an LSTM on data before the cutoff and predict the next close for each quote from then on.

    The input features are daily return, price range and volume. ``next_return`` is the realised return.
    """
    model_path = Workspace(spark).path("model")
    lstm.train_lstm(history(spark, folder), cutoff, model_path)
    return lstm.forecast_closes(history(spark, folder), cutoff, model_path)


def item_autoregression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an AR(1) model to each company's returns and forecast its next close.

    A positive slope indicates momentum, and a negative slope indicates mean reversion.
    """
    coefficients_df = stored(
        autoregression.fit_items(history(spark, folder)), "coefficients"
    )
    return autoregression.forecast_next_closes(coefficients_df)


def forecast_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Run a walk-forward backtest that evaluates each month with a model trained on earlier data.

    The model adds value only where ``model_rmse`` is below ``naive_rmse``, the error of a zero-return baseline.
    """
    return autoregression.evaluate_walk_forward(history(spark, folder))


def item_garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit GARCH(1,1) parameters for each company and forecast its next-day volatility.

    ``alpha`` measures sensitivity to shocks, and ``beta`` measures volatility persistence.
    """
    return garch.fit_garch(history(spark, folder))


def anomaly_classifier(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Train an anomaly classifier on labelled quotes before the cutoff and score each quote from then on.

    Scores range from 0 to 1, so reviewers can prioritise the most likely anomalies.
    """
    model_path = Workspace(spark).path("model")
    features_df = checkpoint_df(anomalies.build_quote_features(history(spark, folder)))
    labels_df = read_dataset(spark, folder, "quote_labels").filter(
        col("basdt") < cutoff
    )
    anomalies.train_classifier(
        checkpoint_df(anomalies.attach_labels(features_df, labels_df)), model_path
    )
    scoring_df = features_df.filter(col("basdt") >= cutoff)
    return anomalies.score(scoring_df, anomalies.load_classifier(model_path)).drop(
        "features"
    )


def multivariate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes that are multivariate outliers for their market in return, price range and turnover.

    The method is unsupervised and detects combinations that univariate checks would miss.
    """
    models_df = stored(
        outliers.fit_market_models(history(spark, folder)), "market_models"
    )
    return outliers.find_outlier_quotes(history(spark, folder), models_df)


def item_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies into five segments by volatility, liquidity and size.

    The scaler and centroids are saved so new listings can be assigned without refitting.
    """
    profiles_df = segments.build_item_profiles(history(spark, folder))
    return segments.segment(profiles_df, Workspace(spark).path("model"))


def input_drift_monitor(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Measure the drift in each month's distribution of daily changes against the pre-cutoff baseline.

    A month flagged as ``drifted`` is a signal to retrain the models.
    """
    return drift.compute_change_drift(history(spark, folder), cutoff)


def model_retrain_and_promote(
    spark: SparkSession, folder: str, *, deliveries: int = 3
) -> DataFrame:
    """Score the staged quotes as a stream, retraining the anomaly model between deliveries.

    The initial model is trained on the warehouse. Between deliveries, labels for the quotes scored so far become
    available: the serving model may be rolled back, and a candidate is promoted if it performs better. Each row
    includes its model version and the holdout losses on which that version was promoted.
    """
    workspace = Workspace(spark)
    history_df = history(spark, folder)
    registry = ModelRegistry(
        Table(spark, workspace.table_name("decisions")), workspace.path("models")
    )
    baseline = Table(spark, workspace.table_name("usual"))
    scores = quote_table(spark, workspace.table_name("scores"))
    history_labels_df, staged_labels_df = (
        read_dataset(spark, folder, name) for name in ("quote_labels", "staged_labels")
    )
    refresh_model_and_baseline(registry, baseline, history_df, history_labels_df)

    replay = StreamReplay(
        read_staged_quotes(spark, folder),
        "batch_id",
        workspace.path("inbox"),
        deliveries,
    )
    for remaining_deliveries in reversed(range(deliveries)):
        start_scoring_stream(
            replay.land(1),
            baseline,
            registry,
            scores,
            Runner(workspace.path("progress")),
        ).awaitTermination()
        if remaining_deliveries:
            latest_df = checkpoint_df(
                newest(union_versions(history_df, scores.read()), QUOTE_VERSIONS)
            )
            refresh_model_and_baseline(
                registry,
                baseline,
                latest_df,
                history_labels_df.unionByName(
                    staged_labels_df.join(scores.read(), [*KEY], "semi")
                ),
            )

    promotions_df = registry.decisions.read().filter(col("action") == "promoted")
    scored_df = scores.read().join(promotions_df, "model_version")
    return scored_df.select(
        *KEY, "clpr", "anomaly_score", "model_version", "model_loss", "rival_loss"
    )
