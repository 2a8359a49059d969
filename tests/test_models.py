"""Tests for the trained models, evaluated on held-out data."""

import re
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.models import anomalies, attacks, load, scaling_policy
from floodgauge.models.training import assign_folds
from floodgauge.plans import common_sql as sql
from floodgauge.plans import learning, streams
from floodgauge.plans.ground_truth_sql import TRAINING_SET
from floodgauge.policy import DEFAULT_POLICY
from floodgauge.schemas import INBOUND, OUTBOUND, InputError
from floodgauge.sources.tables import read_table, read_tables
from tests import builders
from tests.builders import at, collect_sorted, sample, table
from tests.comparison import assert_matches_sql, query
from tests.deliveries import make_request

PLAUSIBLE_SAMPLES_SQL = f"""(
    SELECT * FROM {sql.SERVICE_SAMPLES}
    WHERE {INBOUND} BETWEEN 0 AND 1e9 AND {OUTBOUND} BETWEEN 0 AND 1e9)"""
RUN_FOLDS_SQL = """(
    SELECT run_id, (row_number() OVER (ORDER BY run_id) % 3)::INT AS fold
    FROM label_log GROUP BY run_id)"""
HELD_OUT_SAMPLES_SQL = f"""
    SELECT hostname, ts, seq, run_id, ddos
    FROM {sql.with_labels(PLAUSIBLE_SAMPLES_SQL)} JOIN {RUN_FOLDS_SQL} USING (run_id) WHERE fold = 0"""
BUCKETS_WITH_FOLDS_SQL = f"(({TRAINING_SET}) JOIN {RUN_FOLDS_SQL} USING (run_id))"
PLAUSIBLE_BUCKETS_SQL = f"""(
    SELECT hostname, {sql.bucket(30)} AS bucket_start, avg({INBOUND}) AS mean_in,
        avg({OUTBOUND}) AS mean_out
    FROM {PLAUSIBLE_SAMPLES_SQL} GROUP BY ALL)"""


def roc_area(y_true: pd.Series, y_score: pd.Series) -> float:
    is_attack = y_true == 1
    return (y_score.rank()[is_attack].mean() - (is_attack.sum() + 1) / 2) / (
        ~is_attack
    ).sum()


def test_attack_classifier_outperforms_fixed_rule(spark, fleet, tmp_path):
    tables = read_tables(spark, fleet, "network_samples", "label_log")
    scored_df = attacks.attack_classifier(*tables, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("probability", "predicted"), HELD_OUT_SAMPLES_SQL, fleet
    )
    pdf = scored_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    assert (pdf.predicted == (pdf.probability > 0.5)).all()
    report = {
        row.detector: row
        for row in spark.read.parquet(str(tmp_path / "report")).collect()
    }
    mean_recall = (pdf.predicted == pdf.ddos).groupby(pdf.ddos).mean().mean()
    auc = roc_area(pdf.ddos, pdf.probability)
    assert auc > 0.9 and report["model"].roc_area == pytest.approx(auc, abs=1e-3)
    assert report["model"].mean_recall == pytest.approx(mean_recall)
    assert mean_recall > max(0.85, report["rule"].mean_recall)


def test_anomaly_scores_separate_attacks_from_normal_traffic(spark, fleet):
    scored_df = learning.anomaly_scores(spark, fleet)
    assert_matches_sql(scored_df.drop("score"), HELD_OUT_SAMPLES_SQL, fleet)
    pdf = scored_df.toPandas()
    assert np.isfinite(pdf.score).all() and roc_area(pdf.ddos, pdf.score) > 0.8


def test_sparse_levels_are_weighted_smoothly_by_sample_count(spark):
    def make_features(*rows):
        return table(
            spark, "log_out double, log_ratio double, recent_ratio double", rows
        )

    level_sizes = {1: 1, 2: 29, 3: 30, 4: 200}
    sparse_rows = [
        (level, 1, 1) for level, size in level_sizes.items() for _ in range(size)
    ]
    profile = anomalies.build_baseline_profile(
        make_features(*sparse_rows, *[(9, 0, 0)] * 2000)
    )
    scored_df = anomalies.with_anomaly_score(
        make_features(*((n, 1, 1) for n in range(5))), profile
    )
    expected = [100 * 30 / (30 + size) for size in (0, *level_sizes.values())]
    assert [
        score for _, score in collect_sorted(scored_df, "log_out", "score")
    ] == pytest.approx(expected)


def read_model_parameters(spark, model_dir):
    """Load the fitted parameters of a saved model."""
    if (model_dir / "profile").exists():
        return collect_sorted(spark.read.parquet(str(model_dir / "profile")))
    model = PipelineModel.load(str(model_dir / "model")).stages[-1]
    if hasattr(model, "trees"):
        numbers = re.findall(r"-?\d[\d.E-]*", model.toDebugString.partition("\n")[2])
        return [float(number) for number in numbers]
    return [*model.coefficients, model.intercept]


@pytest.mark.parametrize(
    "name", ["attack_classifier", "anomaly_scores", "user_count_estimator"]
)
def test_held_out_labels_do_not_leak_into_saved_model(spark, fleet, tmp_path, name):
    network_df, stats_df = read_tables(
        spark, fleet, "network_samples", "container_stats"
    )
    labels_df = read_table(spark, fleet, "label_log")
    train = {
        "attack_classifier": partial(attacks.attack_classifier, network_df),
        "anomaly_scores": partial(anomalies.anomaly_scores, network_df),
        "user_count_estimator": partial(
            load.user_count_estimator, network_df, stats_df
        ),
    }[name]
    held_out_runs = [
        row.run_id
        for row in assign_folds(labels_df, "run_id").where("fold = 0").collect()
    ]
    is_held_out = F.col("run_id").isin(held_out_runs).cast("int")
    perturbed_cols = {
        "ddos": F.abs(is_held_out - F.col("ddos")),
        "num_users": F.col("num_users") + 999 * is_held_out,
    }
    train(labels_df, str(tmp_path / "true"))
    train(labels_df.withColumns(perturbed_cols), str(tmp_path / "false"))
    original_params, perturbed_params = (
        read_model_parameters(spark, tmp_path / folder) for folder in ("true", "false")
    )
    assert held_out_runs and np.allclose(original_params, perturbed_params, rtol=1e-9)


def test_held_out_hosts_do_not_leak_into_forecast_model(spark, fleet, tmp_path):
    network_df = read_table(spark, fleet, "network_samples")
    forecast_df = load.load_forecast(network_df, str(tmp_path / "true"))
    held_out_hosts = [
        row.hostname for row in forecast_df.select("hostname").distinct().collect()
    ]
    should_perturb = F.col("hostname").isin(held_out_hosts) & F.col(INBOUND).between(
        0, 10**6
    )
    perturbed_inbound = F.when(should_perturb, 3 * F.col(INBOUND)).otherwise(
        F.col(INBOUND)
    )
    load.load_forecast(
        network_df.withColumn(INBOUND, perturbed_inbound), str(tmp_path / "false")
    )
    original_params, perturbed_params = (
        read_model_parameters(spark, tmp_path / folder) for folder in ("true", "false")
    )
    assert held_out_hosts and np.allclose(original_params, perturbed_params, rtol=1e-9)


def test_cross_validation_scores_every_labelled_row(spark, fleet, tmp_path):
    tables = read_tables(
        spark, fleet, "network_samples", "container_stats", "label_log"
    )
    scored_df = attacks.cross_validate_features(*tables, str(tmp_path))
    expected_sql = (
        f"SELECT hostname, bucket_start, fold, ddos FROM {BUCKETS_WITH_FOLDS_SQL}"
    )
    assert_matches_sql(scored_df.drop("p_network", "p_combined"), expected_sql, fleet)
    report_df = spark.read.parquet(str(tmp_path / "report"))
    report = collect_sorted(report_df, "fold", "feature_set", "roc_area")
    expected = [
        (fold, name, pytest.approx(roc_area(pdf.ddos, pdf[f"p_{name}"]), abs=1e-3))
        for fold, pdf in scored_df.toPandas().groupby("fold")
        for name in ("combined", "network")
    ]
    assert report == expected and min(auc for _, _, auc in report) > 0.8


def test_user_estimates_outperform_median_baseline(spark, fleet):
    estimates_df = learning.user_count_estimator(spark, fleet)
    expected_sql = f"""
        SELECT hostname, bucket_start, run_id, num_users FROM {BUCKETS_WITH_FOLDS_SQL} WHERE fold = 0"""
    assert_matches_sql(estimates_df.drop("estimated_users"), expected_sql, fleet)
    ((median,),) = query(
        fleet, f"SELECT median(num_users) FROM {BUCKETS_WITH_FOLDS_SQL} WHERE fold <> 0"
    )
    pdf = estimates_df.toPandas()
    assert pdf.estimated_users.between(0, 1e6).all()
    mae = (pdf.estimated_users - pdf.num_users).abs().mean()
    assert mae < 0.6 * (median - pdf.num_users).abs().mean()


def test_forecasts_outperform_previous_bucket_baseline(spark, fleet):
    forecast_df = learning.load_forecast(spark, fleet)
    expected_sql = f"""
        SELECT hostname, bucket_start, lag(mean_in) OVER host AS previous_in, mean_in AS actual_in
        FROM {PLAUSIBLE_BUCKETS_SQL} WINDOW host AS (PARTITION BY hostname ORDER BY bucket_start)
        QUALIFY dense_rank() OVER (ORDER BY hostname) % 3 = 0
            AND epoch(bucket_start) - epoch(lag(bucket_start) OVER host) = 30"""
    assert_matches_sql(forecast_df.drop("forecast_in"), expected_sql, fleet)
    pdf = forecast_df.toPandas()
    assert pdf.forecast_in.between(0, 1e10).all()
    l2_error = np.linalg.norm(pdf.forecast_in - pdf.actual_in)
    assert l2_error < 0.95 * np.linalg.norm(pdf.previous_in - pdf.actual_in)


def test_regimes_cluster_well_and_saved_model_is_reusable(spark, fleet, tmp_path):
    network_df = read_table(spark, fleet, "network_samples")
    regimes_df = load.traffic_regimes(network_df, str(tmp_path))
    expected_sql = f"""
        SELECT hostname, bucket_start, ln(1 + mean_in) AS log_in, ln(1 + mean_out) AS log_out
        FROM {PLAUSIBLE_BUCKETS_SQL}"""
    assert_matches_sql(regimes_df.select(regimes_df.columns[:4]), expected_sql, fleet)
    pdf = regimes_df.toPandas().sort_values("log_in")
    points = pdf[["log_in", "log_out"]].to_numpy()
    assigned_centres = pdf[["centre_in", "centre_out"]].to_numpy()
    centres = np.unique(assigned_centres, axis=0)
    assert sorted(set(pdf.regime)) == [0, 1, 2, 3] and len(centres) == 4
    cluster_means = (
        pdf.groupby("regime")[["log_in", "log_out"]].transform("mean").to_numpy()
    )
    assert np.abs(cluster_means - assigned_centres).max() < 0.05
    min_sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
    assert np.allclose(((points - assigned_centres) ** 2).sum(axis=1), min_sq_distances)
    quartiles = np.array_split(points, 4)
    assert min_sq_distances.sum() < sum(
        len(group) * group.var(axis=0).sum() for group in quartiles
    )
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    reassigned_df = load.assign_regimes(load.traffic_points(network_df), saved_model)
    columns = ("hostname", "bucket_start", "regime")
    assert collect_sorted(reassigned_df, *columns) == collect_sorted(
        regimes_df, *columns
    )


def test_stream_scores_each_sample_once_using_only_its_own_traffic(spark, fleet):
    scored_df = streams.stream_attack_scoring(spark, fleet)
    expected_sql = (
        f"SELECT hostname, ts, seq, {INBOUND}, {OUTBOUND} FROM {PLAUSIBLE_SAMPLES_SQL}"
    )
    assert_matches_sql(scored_df.drop("probability", "predicted"), expected_sql, fleet)
    pdf = scored_df.toPandas()
    assert pdf.groupby([INBOUND, OUTBOUND]).probability.nunique().max() == 1
    labels_by_seq = dict(
        query(fleet, f"SELECT seq, ddos FROM {sql.with_labels(PLAUSIBLE_SAMPLES_SQL)}")
    )
    y_true = pdf.seq.map(labels_by_seq).dropna()
    assert roc_area(y_true, pdf.probability[y_true.index]) > 0.93


def test_learned_policy_generalises_to_unseen_runs(spark, fleet, tmp_path, monkeypatch):
    """The policy is trained on the scheduler log, which shares no runs with the label log.

    Actions are chosen at the end of a step, so ground truth is the label at the start of the next.
    """
    monkeypatch.setattr(learning, "new_folder", lambda *_: str(tmp_path))
    steps_pdf = learning.learned_scaling_policy(spark, fleet).toArrow().to_pandas()
    policy_df, report_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("policy", "report")
    )
    cost_by_policy = dict(
        collect_sorted(
            report_df.where("held_out_steps > 100"), "policy", "cost_per_step"
        )
    )
    assert 0 < cost_by_policy["learned"] < cost_by_policy["rule"]
    scale_down_levels = collect_sorted(
        policy_df.where("action = 'scale_down'"), "load_level"
    )
    assert (
        scaling_policy.LOAD_EDGES[max(scale_down_levels)[0]] <= DEFAULT_POLICY.high_in
    )
    labels_sql = f"""
        SELECT cluster_name, bucket_start - INTERVAL 30 SECONDS, max(ddos) FROM ({TRAINING_SET})
        JOIN cluster_nodes USING (hostname) WHERE ddos IS NOT NULL GROUP BY ALL"""
    labels_pdf = pd.DataFrame(
        query(fleet, labels_sql), columns=["cluster_name", "bucket_start", "ddos"]
    )
    unseen_pdf = steps_pdf.merge(labels_pdf)
    mitigation_rate = (unseen_pdf.action == "mitigate").groupby(unseen_pdf.ddos).mean()
    assert mitigation_rate[1] > 0.5 and mitigation_rate[0] < 0.1
    normal_pdf = unseen_pdf[unseen_pdf.ddos == 0]
    assert normal_pdf.scaled_after[normal_pdf.inbound > 40_000].mean() > 0.8
    assert normal_pdf.scaled_after[normal_pdf.inbound < 5_000].mean() < 0.2
    for _, actions_pdf in steps_pdf[steps_pdf.action.str.startswith("scale")].groupby(
        "cluster_name"
    ):
        ordered_actions = list(actions_pdf.sort_values("bucket_start").action)
        assert set(ordered_actions[::2]) == {"scale_up"} and set(
            ordered_actions[1::2]
        ) <= {"scale_down"}


@pytest.mark.parametrize(
    "price, seen, expected",
    [(1.0, 500, "scale_up"), (9.0, 500, "none"), (1.0, 1, "none")],
)
def test_scale_up_requires_net_savings_and_enough_observations(price, seen, expected):
    num_states = scaling_policy.NUM_STATES
    delay_ms = np.repeat([[6.0], [3.0]], num_states, axis=1)
    identity_transitions = np.eye(num_states)
    light_load = 1000 * delay_ms
    dynamics = scaling_policy.Dynamics(
        np.full(num_states, seen),
        identity_transitions,
        identity_transitions,
        delay_ms,
        light_load,
    )
    first_unscaled = scaling_policy.compute_optimal_actions(
        dynamics, scaling_policy.Costs(replica=price)
    )[0]
    assert first_unscaled[4:6] == (False, expected)


def test_policy_training_includes_slow_responses_large_floods_and_unsampled_buckets(
    spark,
):
    nodes_df = table(spark, schemas.CLUSTER_NODES, [("ns1", "lab", "ns1", "lab")])
    flood_df = builders.network(spark, [sample(1, 5 * 10**9, None)])
    steps_df = scaling_policy.build_cluster_steps(
        flood_df, table(spark, schemas.CONTAINER_STATS, []), nodes_df
    )
    empty_run_tables = table(spark, schemas.TASK_EVENTS, []), table(
        spark, schemas.TASKS, []
    )
    steps_df = scaling_policy.with_run_state(steps_df, *empty_run_tables)
    request_rows = [
        make_request(2, 1, response=4000.0),
        make_request(3, 2, response=None),
        make_request(70, 3),
    ]
    requests_df = table(spark, schemas.DNS_REQUESTS, request_rows)
    response_times_df = scaling_policy.compute_response_times(
        requests_df, nodes_df, steps_df, scaling_policy.Costs()
    )
    assert collect_sorted(
        response_times_df, "bucket_start", "delay_ms", "busiest_in"
    ) == [
        (at(0), (4000 + 50) / 2, 5 * 10**9),
        (at(60), 1, 5 * 10**9),
    ]


def test_training_without_labels_raises_input_error(spark, small_fleet, tmp_path):
    network_df, labels_df = read_tables(
        spark, small_fleet, "network_samples", "label_log"
    )
    with pytest.raises(InputError, match="no examples"):
        attacks.attack_classifier(network_df, labels_df.limit(0), str(tmp_path))
