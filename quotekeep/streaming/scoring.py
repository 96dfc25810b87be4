"""Score incoming quotes for trading anomalies with the model that is currently live."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotekeep.models.anomalies import build_incoming_features
from quotekeep.models.registry import ModelRegistry
from quotekeep.operators.upsert import rewriting
from quotekeep.operators.versions import newest
from quotekeep.schema import QUOTE_COLUMNS
from quotekeep.sources.table import Table
from quotekeep.streaming.runner import Runner
from quotekeep.warehouse.quotes import QUOTE_VERSIONS

# If an identical row was scored twice, keep the score from the later model version.
_SCORED_VERSIONS = replace(
    QUOTE_VERSIONS, tie_breakers=(*QUOTE_VERSIONS.tie_breakers, "model_version")
)


def start_scoring_stream(
    quotes: DataFrame,
    baselines: Table,
    registry: ModelRegistry,
    scores: Table,
    runner: Runner,
) -> StreamingQuery:
    """Upsert the latest version of each incoming quote with its ``anomaly_score`` and ``model_version``.

    The registry and the trading ``baselines`` are read for every micro-batch, so updates need no restart.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = registry.score_live(
            build_incoming_features(newest(batch_df, QUOTE_VERSIONS), baselines.read())
        )
        scores.create_if_absent(scored_df.schema)
        with rewriting(scores, batch_df) as (_, existing_df):
            scores.replace_partitions(
                newest(existing_df.unionByName(scored_df), _SCORED_VERSIONS)
            )

    return runner.start(quotes.select(*QUOTE_COLUMNS), process_batch)
