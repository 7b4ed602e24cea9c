"""Tests for stores with many symbol partitions."""

from equirank.sources.symbol_store import SymbolStore
from tests.support import session_settings


def test_partition_discovery_parallelism_is_capped(spark, tmp_path):
    store = SymbolStore(spark, str(tmp_path), "symbol string, trade_date date")
    store.seed(
        spark.range(40).selectExpr(
            "'S' || id AS symbol", "DATE '2019-01-02' AS trade_date"
        )
    )
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    sc = spark.sparkContext
    with session_settings(spark, {conf_key: 10_000, "spark.sql.shuffle.partitions": 4}):
        sc.setLocalProperty("spark.jobGroup.id", "listing")
        try:
            df = store.read()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert spark.conf.get(conf_key) == "10000"
    assert df.count() == 40
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 4
