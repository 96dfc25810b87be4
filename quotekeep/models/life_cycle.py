"""Retrain the anomaly model using only the quotes ingested so far."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from quotekeep.errors import EmptyInputError
from quotekeep.models import anomalies
from quotekeep.models.registry import ModelRegistry
from quotekeep.schema import KEY
from quotekeep.session import run_concurrently
from quotekeep.sources.table import Table
from quotekeep.workspace import checkpoint_df

log = logging.getLogger(__name__)


def refresh_model_and_baseline(
    registry: ModelRegistry,
    baseline_table: Table,
    quotes: DataFrame,
    verdicts: DataFrame,
    training_days: int = 60,
) -> None:
    """Update the serving model and the trading baseline from the ``quotes`` ingested so far.

    A labelled example is fresh if no earlier refresh has processed it, so no saved model was trained on it.
    The serving model is first evaluated against its predecessor on the fresh examples, and rolled back if it
    underperforms. A candidate is then trained on the last ``training_days`` of examples, with half of the fresh
    ones held out, and promoted if it beats the serving model on that holdout set. If there are no fresh
    examples, the models are left unchanged.
    """
    _, examples = run_concurrently(
        baseline_table.spark,
        lambda: baseline_table.overwrite(anomalies.compute_trading_baseline(quotes)),
        lambda: _build_labelled_examples(registry, quotes, verdicts),
    )
    fresh_examples = examples.filter("fresh")
    latest_date, fresh_count = examples.agg(F.max("basdt"), count_if("fresh")).first()
    if not fresh_count:
        return

    decisions = [registry.watch(fresh_examples)]
    is_holdout = col("fresh") & (xxhash64(*KEY) % 2 == 0)
    is_recent = col("basdt") > latest_date - timedelta(training_days)
    try:
        decisions.append(
            registry.retrain(
                examples.filter(is_recent & ~is_holdout), examples.filter(is_holdout)
            )
        )
    except EmptyInputError as error:
        log.warning("no candidate was trained: %s", error)
    for decision in filter(None, decisions):
        log.info("model %d was %s", decision.model_version, decision.action)
    _reviewed_keys_table(registry).append(fresh_examples.select(*KEY))


def _build_labelled_examples(
    registry: ModelRegistry, quotes: DataFrame, verdicts: DataFrame
) -> DataFrame:
    reviewed_table = _reviewed_keys_table(registry)
    reviewed_table.create_if_absent(quotes.select(*KEY).schema)
    examples = anomalies.attach_labels(anomalies.build_quote_features(quotes), verdicts)
    reviewed_keys = reviewed_table.read().withColumn("fresh", lit(False))
    return checkpoint_df(
        examples.join(reviewed_keys, list(KEY), "left").fillna({"fresh": True})
    )


def _reviewed_keys_table(registry: ModelRegistry) -> Table:
    """Return the table of quote keys whose verdicts were processed by an earlier refresh."""
    return registry.decisions.companion("reviewed")
