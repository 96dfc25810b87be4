"""Lifecycle management for the anomaly model: retraining, evaluation, promotion, rollback and live scoring.

Saved models are immutable. An append-only decision log determines the serving model, so switching
models takes one small write, and a job that fails before that write has no effect.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, greatest, lit, log, when
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from quotekeep.errors import JobError
from quotekeep.models.anomalies import load_classifier, score, train_classifier
from quotekeep.session import create_local_df
from quotekeep.sources.table import Table
from quotekeep.workspace import join_path

DECISION_SCHEMA = (
    StructType()
    .add("decision_no", IntegerType())
    .add("action", StringType())
    .add("model_version", IntegerType())
    .add("model_path", StringType())
    .add("model_loss", DoubleType())
    .add("rival_loss", DoubleType())
)


class ModelRegistry:
    """Logs decisions to the ``decisions`` table and saves models under ``folder``. Assumes a single writer.

    Models are compared by log loss on labelled quotes that neither was trained on.
    """

    def __init__(self, decisions: Table, folder: str):
        self.decisions = decisions
        self.folder = folder
        self._load = cache(load_classifier)

    def retrain(self, training: DataFrame, holdout: DataFrame) -> Row:
        """Train a candidate and promote it if it is the first model or outperforms the serving model."""
        history = self.history()
        version = 1 + max((entry.model_version for entry in history), default=0)
        path = join_path(self.folder, f"version-{version}-{uuid.uuid4().hex}")
        train_classifier(training, path)

        baseline_paths = [
            entry.model_path for entry in _get_active_promotions(history)[-1:]
        ]
        loss, baseline_loss = self._losses(holdout, path, *baseline_paths)
        should_promote = not baseline_paths or (
            loss is not None and loss < baseline_loss
        )
        return self._record(
            history,
            "promoted" if should_promote else "rejected",
            version,
            path,
            loss,
            baseline_loss,
        )

    def watch(self, recent_df: DataFrame, tolerance: float = 0.02) -> Row | None:
        """Roll back the serving model if its loss on ``recent_df`` exceeds the previous model's.

        The model is ``confirmed`` if the relative increase is within ``tolerance``. Returns ``None`` if
        there is no previous model or no data to evaluate.
        """
        history = self.history()
        promotions = _get_active_promotions(history)
        if len(promotions) < 2:
            return None
        previous, serving = promotions[-2:]
        loss, previous_loss = self._losses(
            recent_df, serving.model_path, previous.model_path
        )
        if loss is None:
            return None
        action = (
            "rolled_back" if loss > previous_loss * (1 + tolerance) else "confirmed"
        )
        return self._record(
            history,
            action,
            serving.model_version,
            serving.model_path,
            loss,
            previous_loss,
        )

    def score_live(self, features: DataFrame) -> DataFrame:
        """Score ``features`` with the current serving model and add its ``model_version``."""
        promotions = _get_active_promotions(self.history())
        if not promotions:
            raise JobError("no model has been promoted yet")
        scored_df = score(features, self._load(promotions[-1].model_path)).drop(
            "features"
        )
        return scored_df.withColumn("model_version", lit(promotions[-1].model_version))

    def history(self) -> list[Row]:
        """Return the decision log, oldest first, with one row per decision."""
        self.decisions.create_if_absent(DECISION_SCHEMA)
        return sorted(
            self.decisions.read().collect(), key=lambda entry: entry.decision_no
        )

    def _record(self, history: list[Row], *values) -> Row:
        entry = Row(*DECISION_SCHEMA.names)(len(history) + 1, *values)
        self.decisions.append(
            create_local_df(self.decisions.spark, [entry], DECISION_SCHEMA)
        )
        return entry

    def _losses(
        self, examples: DataFrame, model_path: str, baseline_path: str | None = None
    ) -> Row:
        """Compute both models' mean log loss in one pass. A loss is ``None`` if there is no data or no such model."""
        scored_df = score(examples, self._load(model_path), "model")
        if not baseline_path:
            return scored_df.agg(_log_loss("model"), lit(None)).first()
        return (
            score(scored_df, self._load(baseline_path), "rival")
            .agg(_log_loss("model"), _log_loss("rival"))
            .first()
        )


def _get_active_promotions(history: list[Row]) -> list[Row]:
    """Return the promotions that have not been rolled back. The last one is the serving model."""
    promotions = []
    for entry in history:
        if entry.action == "promoted":
            promotions.append(entry)
        elif entry.action == "rolled_back":
            promotions.pop()
    return promotions


def _log_loss(probability_column: str) -> Column:
    likelihood = when(col("label") == 1, col(probability_column)).otherwise(
        1 - col(probability_column)
    )
    return avg(-log(greatest(likelihood, lit(1e-12))))
