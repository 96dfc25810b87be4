"""A single LSTM, trained on all companies' time series, that forecasts the next closing price.

Training is data-parallel. Items are hashed into shards of a fixed target size, so the model does not
depend on the cluster. Each epoch trains one model replica per shard and averages the replicas,
weighted by their number of training samples. Tasks return only weights, never training data.
Averaging shrinks the replicas' update, which momentum across epochs compensates for
(Wang et al., "SlowMo", 2020).
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    tanh,
    xxhash64,
)

from quotekeep.analytics.series import (
    collect_item_arrays,
    compute_daily_returns,
    rows_before,
)
from quotekeep.errors import EmptyInputError
from quotekeep.functions.matrices import slice_batches, padded, unpad_matrix
from quotekeep.models.forecasts import clipped_return
from quotekeep.models.lstm_cell import Lstm
from quotekeep.operators.reductions import sum_over_partitions
from quotekeep.schema import ITEM, KEY
from quotekeep.session import create_local_df, register_pickle_by_value
from quotekeep.sources.spreading import repartition_if_small
from quotekeep.workspace import checkpoint_df

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

_INPUT_FEATURES = ("move", "swing", "surge")
# Returns and price ranges are normalized by a typical daily return.
_RETURN_SCALE = 0.025
_MODEL_SCHEMA = "hidden int, weights array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for LSTM training.

    Attributes:
        min_gain: Stop early after two consecutive epochs reduce the loss by less than this fraction.
        shard_items: Approximate number of items each model replica trains on per epoch.
        batch_items: Number of items per mini-batch.
        unrolled_days: Truncated backpropagation length. The state is carried through the whole series.
    """

    hidden: int = 8
    max_epochs: int = 30
    min_gain: float = 0.002
    shard_items: int = 128
    batch_items: int = 32
    unrolled_days: int = 24
    learning_rate: float = 0.01
    momentum: float = 0.5
    seed: int = 0


def train_lstm(
    quotes: DataFrame,
    cutoff: date,
    model_path: str,
    training: TrainingConfig = TrainingConfig(),
) -> None:
    """Train on the quotes dated before ``cutoff`` and save the weights to ``model_path``."""
    network = Lstm(len(_INPUT_FEATURES), training.hidden)
    sequences = checkpoint_df(
        _build_sequences(quotes.filter(col("basdt") < cutoff)).select(
            *ITEM, *_INPUT_FEATURES
        )
    )
    shard_id = pmod(
        xxhash64(*ITEM),
        lit(max(1, math.ceil(sequences.count() / training.shard_items))),
    )
    shards = sequences.groupBy(shard_id).agg(
        sort_array(collect_list(struct(*ITEM, *_INPUT_FEATURES))).alias("items")
    )
    weights = _fit(
        checkpoint_df(repartition_if_small(shards.select("items"), scan=sequences)),
        network,
        training,
    )
    model_df = create_local_df(
        quotes.sparkSession, [(training.hidden, weights)], _MODEL_SCHEMA
    )
    model_df.write.parquet(model_path)


def forecast_closes(quotes: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Predict the next return and close for each quote on or after ``start_date`` using the saved model.

    ``next_return`` holds the actual return and is null for an item's last quote.
    """
    network, weights = _load(quotes.sparkSession, model_path)
    forecasts = _build_sequences(quotes, "clpr", "daily_return").mapInArrow(
        lambda batches: (
            _forecast_batch(batch, network, weights) for batch in slice_batches(batches)
        ),
        "itmsnm string, mrktctg string, basdt array<date>, clpr array<bigint>,"
        " daily_return array<double>, predicted_return array<double>",
    )
    daily_records = arrays_zip("basdt", "clpr", "predicted_return", "next_return")
    predicted_close = col("clpr") * (1 + col("predicted_return"))
    return (
        forecasts.withColumn(
            "next_return", F.slice("daily_return", 2, size("daily_return"))
        )
        .select(*ITEM, inline(daily_records))
        .filter(col("basdt") >= start_date)
        .select(
            *KEY,
            "clpr",
            predicted_close.alias("predicted_close"),
            "predicted_return",
            "next_return"
        )
    )


def _fit(shards: DataFrame, network: Lstm, training: TrainingConfig) -> np.ndarray:
    """Train with early stopping and return the best weights. Each epoch evaluates the weights it starts from."""
    weights = network.initial_weights(training.seed)
    velocity = 0.0
    best_weights = weights
    best_loss = np.inf
    stalled_epochs = 0
    for epoch in range(training.max_epochs):
        train_fn = partial(
            _train_partition,
            network=network,
            weights=weights,
            training=training,
            epoch=epoch,
        )
        *weighted_sum, num_samples, loss = sum_over_partitions(
            shards, train_fn, (len(weights) + 2,)
        )
        if not num_samples:
            raise EmptyInputError("no item has two quotes to train on")
        log.info("mean squared error after %d epochs: %.5f", epoch, loss / num_samples)
        if loss < best_loss:
            best_weights = weights
        stalled_epochs = (
            stalled_epochs + 1 if loss >= best_loss * (1 - training.min_gain) else 0
        )
        if stalled_epochs == 2:
            break
        best_loss = min(loss, best_loss)
        # Reset the momentum after a stalled epoch, since it has probably overshot.
        velocity = (
            (0.0 if stalled_epochs else training.momentum * velocity)
            + np.array(weighted_sum) / num_samples
            - weights
        )
        weights = weights + velocity
    return best_weights


def _build_sequences(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Build per-item feature arrays: daily return, price range, and volume relative to the previous week."""
    price_range = (F.log("hipr") - F.log("lopr")) / _RETURN_SCALE - 1
    relative_volume = F.log("trqu") - avg(F.log("trqu")).over(rows_before(5))
    features_df = compute_daily_returns(quotes).withColumns(
        {
            "move": clipped_return() / _RETURN_SCALE,
            "swing": tanh(price_range),
            "surge": tanh(relative_volume),
        }
    )
    return collect_item_arrays(
        features_df.fillna(0.0, list(_INPUT_FEATURES)), *extra_columns, *_INPUT_FEATURES
    )


def _load(spark: SparkSession, model_path: str) -> tuple[Lstm, np.ndarray]:
    hidden_size, weights = spark.read.schema(_MODEL_SCHEMA).parquet(model_path).first()
    return Lstm(len(_INPUT_FEATURES), hidden_size), np.array(weights)


def _to_padded_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return padded inputs of shape (days, features, items) and a validity mask of shape (days, items)."""
    values, masks = zip(*(padded(batch[name]) for name in _INPUT_FEATURES))
    return np.ascontiguousarray(np.transpose(values, (2, 0, 1)), np.float32), masks[0].T


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: Lstm,
    weights: np.ndarray,
    training: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Run ``_train_shard`` on each shard in a partition and sum the results."""
    shards = (
        pa.RecordBatch.from_struct_array(items.values)
        for batch in batches
        for items in batch["items"]
    )
    return sum(
        (_train_shard(shard, network, weights, training, epoch) for shard in shards),
        np.zeros(len(weights) + 2),
    )


def _train_shard(
    shard: pa.RecordBatch,
    network: Lstm,
    weights: np.ndarray,
    training: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Train on one shard for one epoch using Adam.

    Returns the updated weights times the sample count, the sample count, and the initial weights' total squared error.
    """
    learning_rate = training.learning_rate / (1 + epoch) ** 0.5
    initial_weights = weights
    first_moment = 0.0
    second_moment = 0.0
    step = 0
    num_samples = 0
    loss = 0.0
    for batch in slice_batches([shard], training.batch_items):
        features, mask = _to_padded_arrays(batch)
        inputs = features[:-1]
        targets = features[1:, 0]
        target_mask = mask[1:]
        state = network.initial_state(batch.num_rows)
        loss += np.square(network.run(initial_weights, inputs, state)[0] - targets)[
            target_mask
        ].sum()
        for start in range(0, len(inputs), training.unrolled_days):
            window = slice(start, start + training.unrolled_days)
            grad, state = network.gradient(
                weights, inputs[window], targets[window], target_mask[window], state
            )
            step += 1
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.99 * second_moment + 0.01 * grad**2
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weights = (
                weights - learning_rate * first_moment / (1 - 0.9**step) / denominator
            )
        num_samples += target_mask.sum()
    return np.append(weights * num_samples, [num_samples, loss])


def _forecast_batch(
    batch: pa.RecordBatch, network: Lstm, weights: np.ndarray
) -> pa.RecordBatch:
    features, mask = _to_padded_arrays(batch)
    predictions, _ = network.run(
        weights, features, network.initial_state(batch.num_rows)
    )
    returns = unpad_matrix(predictions.T.astype(float) * _RETURN_SCALE, mask.T)
    return batch.drop_columns(list(_INPUT_FEATURES)).append_column(
        "predicted_return", returns
    )
