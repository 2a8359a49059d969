"""Tests for stream restarts: thresholds may change, but stored state must remain compatible."""

from dataclasses import replace

import pytest

from floodgauge.policy import DEFAULT_POLICY
from floodgauge.schemas import InputError
from floodgauge.streaming import controller, metrics, service
from tests.builders import collect_sorted, sample
from tests.deliveries import deliver

pytestmark = pytest.mark.usefixtures("few_state_partitions")


@pytest.mark.parametrize(
    "job_type, setting, value",
    [
        (metrics.LatestSamplesStream, "buckets", 5),
        (metrics.MetricStream, "fields", ["network_in_bytes"]),
        (metrics.MetricPairStream, "seconds", 60),
        (service.ServerLoadStream, "length", "5 minutes"),
        (controller.MetricController, "keys", ["hostname"]),
    ],
)
def test_restart_rejects_settings_incompatible_with_state(
    spark, tmp_path, job_type, setting, value
):
    (feed_dir := tmp_path / "feed").mkdir()
    job = job_type(spark, str(tmp_path / "out"))
    feed_paths = [str(feed_dir)] * len(job.feed_schemas)
    job.catch_up(*feed_paths)
    with pytest.raises(InputError, match=f"started with {setting}="):
        replace(job, **{setting: value}).catch_up(*feed_paths)
    job.catch_up(*feed_paths)


def test_restart_accepts_new_thresholds_but_rejects_different_job(spark, tmp_path):
    job = controller.DecisionStream(spark, str(tmp_path))
    deliver(job, [sample(second, 25_000) for second in (1, 2, 3)])
    with pytest.raises(InputError, match="started with job='DecisionStream'"):
        deliver(controller.EvidenceStream(spark, job.output), [])
    deliver(
        replace(job, policy=replace(DEFAULT_POLICY, high_in=20_000)),
        [sample(4, 25_000)],
    )
    assert collect_sorted(job.result().where("action <> 'none'"), "seq", "action") == [
        (4, "scale_up")
    ]
