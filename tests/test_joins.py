"""Test skew handling in joins and the broadcast size threshold."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.operators import joins
from tests.support import collect_multiset, records


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third sharing one hot key, in a session with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    ids_df = session.range(30_000, numPartitions=10)
    return ids_df.selectExpr("id", "if(id % 3 = 0, -1, id div 3) AS key")


def get_max_partition_size(df):
    rows = records(df.withColumn("task", F.spark_partition_id()))
    return max(Counter(row["task"] for row in rows).values())


def test_group_aggregate_join_spreads_hot_key_across_partitions(skewed):
    joined_df = joins.with_group_aggregates(skewed, "key", "id", {"size": F.count("*")})
    assert collect_multiset(joined_df.select("size")) == {
        (10_000,): 10_000,
        (2,): 20_000,
    }
    assert get_max_partition_size(joined_df) < 1500


def test_skew_aware_join_keeps_hot_key_rows_distributed(skewed):
    counts_df = skewed.filter("key < 9000").groupBy("key").count()
    joined_df = joins.skew_aware_join(skewed, counts_df, "key", "count", hot_keys=5)
    assert collect_multiset(joined_df.select("count")) == {
        (10_000,): 10_000,
        (2,): 18_000,
        (None,): 2000,
    }
    assert get_max_partition_size(joined_df) < 1500


def test_only_small_lookup_tables_are_broadcast(spark, monkeypatch):
    def has_broadcast_hint(num_rows):
        lookup_df = joins.materialize_lookup_table(spark.range(num_rows), "ids")
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 10)
    assert has_broadcast_hint(10) and not has_broadcast_hint(11)
