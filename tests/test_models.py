"""Models have no SQL equivalent, so they are checked against NumPy references and evaluated on held-out data."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc

from quotekeep.errors import EmptyInputError, JobError
from quotekeep.models import anomalies, forecasts, garch, life_cycle, lstm, segments
from quotekeep.models.lstm_cell import Lstm
from quotekeep.models.registry import ModelRegistry
from quotekeep.plans import models
from quotekeep.schema import QUOTE_SCHEMA
from quotekeep.session import create_local_df
from quotekeep.sources.table import Table
from quotekeep.streaming.runner import Runner
from quotekeep.streaming.scoring import start_scoring_stream
from quotekeep.workspace import checkpoint_df
from tests.building import create_df, make_price_history, quotes, weekdays
from tests.plain import (
    ITEM_KEY,
    QUOTE_KEY,
    read_valid_quotes,
    read,
    read_quotes_with_returns,
)

CUTOFF = models.CUTOFF


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def select_test_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[(rows.groupby(ITEM_KEY).cumcount() >= 20) & (rows.basdt >= CUTOFF)]


def join_with_expected(result, expected: pd.DataFrame, key=QUOTE_KEY) -> pd.DataFrame:
    joined = result.toPandas().merge(
        expected, on=key, how="outer", validate="1:1", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def roc_auc(scores: pd.Series, positive: pd.Series) -> float:
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_return_forecast_covers_all_test_rows(spark, folder):
    rows = join_with_expected(
        models.next_return_forecast(spark, folder),
        select_test_rows(read_quotes_with_returns(folder)),
    )
    assert (
        np.allclose(rows.actual_return, rows.r)
        and np.isfinite(rows.predicted_return).all()
    )


def test_return_forecast_ranks_items_out_of_sample(spark, data_root):
    rows = models.next_return_forecast(spark, f"{data_root}/sf0.1").toPandas()
    daily_corr = (
        rows.groupby("basdt")[["actual_return", "predicted_return"]].corr().iloc[::2, 1]
    )
    assert rmse(rows.actual_return - rows.predicted_return) < rmse(rows.actual_return)
    assert daily_corr.fillna(0).mean() > 0.05


def test_volume_forecast_beats_five_day_moving_average(spark, folder):
    traded = (
        read_valid_quotes(folder)
        .query("trqu > 0")
        .assign(logged=lambda rows: np.log(rows.trqu))
    )
    traded["naive"] = traded.groupby(ITEM_KEY).logged.transform(
        lambda values: values.shift().rolling(5).mean()
    )
    rows = join_with_expected(
        models.volume_forecast(spark, folder), select_test_rows(traded)
    )
    assert np.allclose(rows.log_volume, rows.logged)
    assert rmse(rows.predicted_log_volume - rows.logged) < rmse(
        rows.naive - rows.logged
    )


@pytest.mark.parametrize(
    "examples", [forecasts.return_examples, forecasts.volume_examples]
)
def test_forecasts_have_no_lookahead_leakage(spark, workspace, examples):
    days = weekdays(date(2023, 7, 3), 60)
    rows = make_price_history(
        "Alpha", days, np.random.default_rng(0).normal(0, 0.02, 60)
    )
    perturbed_rows = [
        row | {"vs": 77_777, "trqu": 5} if row["basdt"] >= days[50] else row
        for row in rows
    ]
    baseline, perturbed = (
        forecasts.predict_out_of_sample(
            examples(quotes(spark, *input_rows)), CUTOFF, workspace.path(name)
        )
        .orderBy("basdt")
        .toPandas()
        for name, input_rows in (("first", rows), ("second", perturbed_rows))
    )
    unaffected = baseline.basdt <= days[50]
    assert np.allclose(
        baseline.prediction[unaffected], perturbed.prediction[unaffected], rtol=1e-9
    )
    assert not np.allclose(
        baseline.prediction[~unaffected], perturbed.prediction[~unaffected]
    )


def test_training_on_empty_input_raises(spark, workspace):
    with pytest.raises(EmptyInputError):
        forecasts.train(
            forecasts.return_examples(quotes(spark)), CUTOFF, workspace.path("model")
        )
    with pytest.raises(EmptyInputError):
        lstm.train_lstm(quotes(spark), CUTOFF, workspace.path("model"))


def garch_likelihood(returns, omega, alpha, beta) -> tuple[float, float]:
    variance, likelihood = np.mean(returns**2), 0.0
    for value in returns:
        likelihood -= (np.log(variance) + value**2 / variance) / 2
        variance = omega + alpha * value**2 + beta * variance
    return likelihood, variance


def test_garch_fits_satisfy_constraints_and_beat_baseline_parameters(spark, folder):
    series = read_quotes_with_returns(folder).groupby(ITEM_KEY).r.apply(np.array)
    series = series[
        series.map(lambda values: len(values) >= 60 and np.count_nonzero(values) >= 30)
    ]
    for fit in join_with_expected(
        models.item_garch_volatility(spark, folder), series.reset_index(), ITEM_KEY
    ).itertuples():
        mean_square = np.mean(fit.r**2)
        assert fit.day_count == len(fit.r)
        assert (
            fit.omega >= mean_square / 1000
            and fit.alpha >= 0
            and fit.beta >= 0
            and fit.alpha + fit.beta < 1
        )
        likelihood, variance = garch_likelihood(fit.r, fit.omega, fit.alpha, fit.beta)
        assert fit.next_volatility == pytest.approx(variance**0.5, rel=1e-9)
        for alpha, beta in ((0, 0), (0.05, 0.9), (0.2, 0.6)):
            assert (
                likelihood
                >= garch_likelihood(
                    fit.r, mean_square * (1 - alpha - beta), alpha, beta
                )[0]
                - 1e-9
            )


def test_garch_recovers_the_parameters_of_a_long_series(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(3).normal(size=4000):
        returns.append(shock * variance**0.5)
        variance = 1.2e-5 + 0.14 * returns[-1] ** 2 + 0.74 * variance
    fit = garch.fit_garch(
        quotes(
            spark,
            *make_price_history("Alpha", weekdays(date(2005, 1, 3), 4000), returns),
        )
    ).first()
    assert (fit.alpha, fit.beta) == (
        pytest.approx(0.14, abs=0.03),
        pytest.approx(0.74, abs=0.05),
    )


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Lstm(inputs=2, hidden=3)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    inputs = rng.normal(size=(6, 2, 4))
    targets = rng.normal(size=(6, 4))
    mask = rng.random((6, 4)) < 0.8
    state = rng.normal(size=(3, 4)), rng.normal(size=(3, 4))

    def loss(trial_weights):
        return (
            np.mean((network.run(trial_weights, inputs, state)[0] - targets)[mask] ** 2)
            / 2
        )

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        network.gradient(weights, inputs, targets, mask, state)[0], expected, atol=1e-7
    )


def test_lstm_learns_a_lagged_dependency(spark, workspace):
    rng = np.random.default_rng(0)
    days = weekdays(date(2022, 1, 3), 480)
    returns = rng.normal(0, 0.015, (48, len(days)))
    for day in range(2, len(days)):
        returns[:, day] -= 0.8 * returns[:, day - 2]
    price_histories = (
        make_price_history(f"item {i}", days, item_returns, seed=i)
        for i, item_returns in enumerate(returns)
    )
    history_df = quotes(
        spark, *(row for price_history in price_histories for row in price_history)
    )
    lstm.train_lstm(history_df, CUTOFF, workspace.path("model"))
    rows = (
        lstm.forecast_closes(history_df, CUTOFF, workspace.path("model"))
        .toPandas()
        .dropna()
    )
    assert rmse(rows.predicted_return - rows.next_return) < 0.7 * rmse(rows.next_return)


def test_lstm_forecasts_every_quote_on_or_after_the_cutoff(spark, folder):
    expected = read_quotes_with_returns(folder).assign(
        following=lambda rows: rows.groupby(ITEM_KEY).r.shift(-1)
    )
    rows = join_with_expected(
        models.lstm_close_forecast(spark, folder),
        expected[expected.basdt >= CUTOFF].drop(columns="clpr"),
    )
    assert np.allclose(rows.next_return, rows.following, equal_nan=True)
    assert np.allclose(rows.predicted_close, rows.clpr * (1 + rows.predicted_return))
    assert rmse((rows.predicted_return - rows.following).dropna()) < 1.01 * rmse(
        rows.following.dropna()
    )


def test_anomaly_scores_meet_auc_threshold_on_held_out_labels(spark, folder):
    rows = join_with_expected(
        models.anomaly_classifier(spark, folder),
        read_valid_quotes(folder).query("basdt >= @CUTOFF"),
    )
    labels = (
        read(folder, "quote_labels")
        .dropna()
        .groupby(QUOTE_KEY)
        .is_anomaly.agg(["min", "max"])
    )
    labelled = rows.merge(labels.query("min == max").reset_index())
    assert rows.anomaly_score.between(0, 1).all()
    assert roc_auc(labelled.anomaly_score, labelled["max"].astype(bool)) >= 0.85


def test_clusters_converge_and_explain_half_the_variance(spark, folder):
    traded = read_quotes_with_returns(folder).query("trprc > 0 and mrkttotamt > 0")
    profiles = traded.assign(
        value=np.log(traded.trprc), cap=np.log(traded.mrkttotamt)
    ).groupby(ITEM_KEY)
    expected = profiles.agg(
        n=("r", "size"), a=("r", "std"), b=("value", "mean"), c=("cap", "mean")
    ).query("n >= 20")
    rows = join_with_expected(
        models.item_behaviour_clusters(spark, folder), expected.reset_index(), ITEM_KEY
    )
    feature_values = rows[list(segments.PROFILE_FEATURES)]
    assert np.allclose(feature_values, rows[["a", "b", "c"]])

    points = (feature_values - feature_values.mean()) / feature_values.std()
    centroids = points.groupby(rows.cluster_no).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == rows.cluster_no) >= 0.98
    assert (
        distances[np.arange(len(rows)), rows.cluster_no].sum()
        <= (points.values**2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, workspace, distinct):
    rows = [(0.1, 10.0 ** (i % distinct), 3.0) for i in range(4 * distinct)]
    profiles_df = create_local_df(
        spark, rows, "volatility double, liquidity double, log_size double"
    )
    clusters_df = (
        segments.segment(profiles_df, workspace.path("model"))
        .select("liquidity", "cluster_no")
        .distinct()
    )
    assert sorted(row.cluster_no for row in clusters_df.collect()) == list(
        range(distinct)
    )
    if distinct:
        assert (
            len(PipelineModel.load(workspace.path("model")).stages[-1].clusterCenters())
            == distinct
        )


@pytest.fixture(scope="module")
def trading():
    return make_price_history(
        "Alpha",
        weekdays(date(2023, 1, 2), 200),
        np.random.default_rng(0).normal(0, 0.02, 200),
    )


@pytest.fixture(scope="module")
def features(spark, trading):
    return checkpoint_df(anomalies.build_quote_features(quotes(spark, *trading)))


@pytest.fixture(scope="module")
def opposed_examples(spark, trading, features):
    """Two training sets over the same quotes: one labels large moves as anomalies, the other small moves."""

    def build_examples(is_anomaly):
        labels = [
            row | {"label_id": i, "is_anomaly": is_anomaly(abs(row["fltrt"]))}
            for i, row in enumerate(trading)
        ]
        return checkpoint_df(
            anomalies.attach_labels(features, create_df(spark, "quote_labels", labels))
        )

    return build_examples(lambda move: move > 2), build_examples(lambda move: move < 1)


@pytest.fixture
def registry(spark, workspace):
    return ModelRegistry(
        Table(spark, workspace.table_name("decisions")), workspace.path("models")
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_still_produces_scores(
    workspace, features, opposed_examples, label
):
    anomalies.train_classifier(
        opposed_examples[0].where(col("label") == label), workspace.path("model")
    )
    scores = (
        anomalies.score(features, anomalies.load_classifier(workspace.path("model")))
        .toPandas()
        .anomaly_score
    )
    assert np.allclose(scores, label, atol=0.01)


def test_running_stream_picks_up_promoted_model(
    spark, workspace, warehouse, trading, opposed_examples, registry
):
    large_moves_df, small_moves_df = opposed_examples
    baseline_table = warehouse.companion("usual")
    input_dir = workspace.path("inbox")
    baseline_table.overwrite(
        anomalies.compute_trading_baseline(quotes(spark, *trading))
    )
    large_move_quote = trading[-1] | {"vs": trading[-1]["clpr"] // 10}
    registry.retrain(small_moves_df, small_moves_df)
    quotes(spark, large_move_quote).write.parquet(input_dir)
    stream_df = spark.readStream.schema(QUOTE_SCHEMA).parquet(input_dir)
    query = start_scoring_stream(
        stream_df,
        baseline_table,
        registry,
        warehouse,
        Runner(workspace.path("progress"), "100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        registry.retrain(large_moves_df, large_moves_df)
        quotes(spark, large_move_quote | {"basdt": date(2024, 1, 2)}).write.mode(
            "append"
        ).parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    scored = warehouse.read().orderBy("basdt").collect()
    assert [(row.model_version, row.anomaly_score > 0.5) for row in scored] == [
        (1, False),
        (2, True),
    ]


def test_registry_promotes_rejects_and_rolls_back(features, opposed_examples, registry):
    large_moves_df, small_moves_df = opposed_examples

    def get_live_version():
        return registry.score_live(features).first().model_version

    with pytest.raises(JobError):
        get_live_version()
    assert (
        registry.retrain(small_moves_df, small_moves_df).action,
        registry.watch(large_moves_df),
        get_live_version(),
    ) == ("promoted", None, 1)
    assert (
        registry.retrain(large_moves_df, large_moves_df).action,
        get_live_version(),
    ) == ("promoted", 2)
    assert (
        registry.retrain(small_moves_df, large_moves_df).action,
        get_live_version(),
    ) == ("rejected", 2)
    assert (registry.watch(large_moves_df).action, get_live_version()) == (
        "confirmed",
        2,
    )
    assert (registry.watch(small_moves_df).action, get_live_version()) == (
        "rolled_back",
        1,
    )


def test_life_cycle_scores_each_staged_quote_once(spark, folder):
    staged_keys = read(folder, "staged_quotes")[QUOTE_KEY].dropna().drop_duplicates()
    rows = join_with_expected(
        models.model_retrain_and_promote(spark, folder), staged_keys
    )
    assert rows.anomaly_score.between(0, 1).all()
    retrained_model_rows = rows[rows.model_version > 1]
    assert (retrained_model_rows.model_loss < retrained_model_rows.rival_loss).all()


def test_serving_features_match_training_features(spark):
    rows = make_price_history(
        "Alpha",
        weekdays(date(2023, 1, 2), 30),
        np.random.default_rng(0).normal(0, 0.02, 30),
    )
    baseline_df = anomalies.compute_trading_baseline(quotes(spark, *rows[:-1]))
    serving_row = anomalies.build_incoming_features(
        quotes(spark, rows[-1]), baseline_df
    ).first()
    training_row = (
        anomalies.build_quote_features(quotes(spark, *rows))
        .orderBy(desc("basdt"))
        .first()
    )
    assert serving_row.features == pytest.approx(training_row.features)


def test_lstm_is_independent_of_partition_count_and_beats_zero_return_baseline(
    spark, data_root, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    results = []
    for partitions in ("1", "32"):
        configure("spark.sql.shuffle.partitions", partitions)
        results.append(
            models.lstm_close_forecast(spark, f"{data_root}/sf0.1")
            .toPandas()
            .sort_values(QUOTE_KEY)
            .dropna()
        )
    single_partition, multi_partition = results
    assert np.allclose(
        single_partition.predicted_return,
        multi_partition.predicted_return,
        rtol=0,
        atol=1e-7,
    )
    assert rmse(
        single_partition.predicted_return - single_partition.next_return
    ) < 0.999 * rmse(single_partition.next_return)


def test_clustering_below_quality_threshold_is_logged(spark, workspace, caplog):
    noise = np.random.default_rng(0).normal(size=(200, 3)).tolist()
    profiles_df = create_local_df(
        spark, noise, "volatility double, liquidity double, log_size double"
    )
    assert (
        segments.segment(
            profiles_df, workspace.path("model"), clusters=2, starts=1
        ).count()
        == 200
    )
    assert "no fit is good" in caplog.text


def test_life_cycle_promotes_and_rolls_back_as_labels_drift(spark, tmp_path, caplog):
    """Labels flag large moves in the history, small moves in the first batch, and large moves again afterwards."""
    days = weekdays(date(2023, 9, 4), 45)
    rng = np.random.default_rng(0)
    rows = [
        row
        for i in range(30)
        for row in make_price_history(
            f"item {i}", days, rng.normal(0, 0.02, 45), seed=i
        )
    ]
    for label_id, row in enumerate(rows):
        batch_id = (days.index(row["basdt"]) + 7) // 13
        move = abs(row["fltrt"])
        row |= {
            "label_id": label_id,
            "batch_id": batch_id,
            "is_anomaly": move < 1 if batch_id == 1 else move > 2,
        }
    history_rows, staged_rows = (
        [row for row in rows if bool(row["batch_id"]) == is_new]
        for is_new in (False, True)
    )
    datasets = {
        "quote_history": history_rows,
        "quote_labels": history_rows,
        "staged_quotes": staged_rows,
        "staged_labels": staged_rows,
    }
    for name, dataset in datasets.items():
        create_df(spark, name, dataset).write.parquet(str(tmp_path / f"{name}.parquet"))

    with caplog.at_level(logging.INFO, life_cycle.__name__):
        scored = (
            models.model_retrain_and_promote(spark, str(tmp_path))
            .toPandas()
            .merge(pd.DataFrame(staged_rows))
        )
    decisions = [
        record.args for record in caplog.records if record.name == life_cycle.__name__
    ]
    assert decisions[:3] == [(1, "promoted"), (2, "promoted"), (2, "rolled_back")]
    assert scored.groupby("batch_id").model_version.agg(set).tolist() == [{1}, {2}, {1}]
