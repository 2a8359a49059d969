"""Test that a join against an aggregate from the same query splits the skewed partition."""

from pyspark.sql import functions as F

from floodgauge.operators.joins import skew_aware_join
from floodgauge.session import session_settings

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def test_adaptive_execution_splits_skewed_partition(spark, capsys):
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn("key", join_key)
    with session_settings(spark, SMALL_CLUSTER_CONF):
        joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 100_000
        joined_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
