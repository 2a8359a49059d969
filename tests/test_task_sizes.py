"""Tests that the number of rows per Spark task stays bounded."""

from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.analysis.policies import compute_host_policy_decisions
from floodgauge.operators import timeline
from floodgauge.operators.slicing import MIN_ROWS_SETTING
from floodgauge.session import session_settings
from tests.builders import network, sample, table


def test_host_policies_use_single_sort_with_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 200, raising=False)
    samples = network(spark, [sample(n, 1, host=f"host{n % 400}") for n in range(4000)])
    nodes = table(
        spark, schemas.CLUSTER_NODES, [{"hostname": "host1", "policy_id": "strict"}]
    )
    policies = table(spark, schemas.POLICIES, [("strict", 1, 2)])
    settings = {
        MIN_ROWS_SETTING: 100,
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        decisions = compute_host_policy_decisions(samples, nodes, policies)
        plan = decisions._jdf.queryExecution().executedPlan().toString()
        partition_ids = decisions.withColumn("task", F.spark_partition_id()).toArrow()[
            "task"
        ]
    partition_sizes = partition_ids.value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 400
    assert plan.count(f"Sort [{timeline.SLICE}") == 1
