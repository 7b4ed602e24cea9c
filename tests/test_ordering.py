"""Tests that skew-safe operators match the equivalent window functions and joins."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from equirank.operators.joins import (
    apply_by_group_size,
    filter_by_symbols,
    prepare_lookup_table,
    salted_join,
)
from equirank.operators.ordering import with_position, with_previous_values
from equirank.sources.local_rows import create_local_dataframe
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key on half the rows, some null keys and mostly null values."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 40) END AS key",
        "pmod(hash(id), 50) AS rank_by",
        "IF(id % 701 = 0 OR id % 10 = 3, id, NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_positions_match_window_function(skewed, keys):
    order_by = [F.desc("rank_by"), "id"]
    window = Window.partitionBy(*keys)
    expected = skewed.select(
        "*",
        (F.count("*").over(window.orderBy(*order_by)) - 1).alias("position"),
        F.count("*").over(window).alias("size"),
    )
    assert_same_rows(
        with_position(skewed, keys, order_by, "position", "size"), expected
    )


def test_previous_values_are_forward_filled_across_partitions(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "before", F.last("value", ignorenulls=True).over(window)
    )
    assert_same_rows(
        with_previous_values(skewed, ["key"], ["id"], before=F.col("value")), expected
    )


def test_hot_key_row_numbering_uses_multiple_partitions(skewed):
    numbered_df = with_position(
        skewed.filter("key = 'hot'"), ["key"], ["id"], "position"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.sets(st.text(st.characters(codec="utf-8"), max_size=3), min_size=5, max_size=30)
)
def test_strings_are_numbered_in_code_point_order(spark, names):
    df = create_local_dataframe(spark, [(name,) for name in names], "name string")
    numbered_rows = collect_tuples(
        with_position(df, [], ["name"], "position"), "position"
    )
    assert numbered_rows == [
        (name, position) for position, name in enumerate(sorted(names))
    ]


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, skewed, broadcast_limit
):
    right_df = spark.range(60).selectExpr(
        "IF(id < 20, 'hot', string(id)) AS key", "id AS other"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = salted_join(
            skewed.coalesce(1), right_df.coalesce(1), ["key"], ["id"], 500
        )
        assert_same_rows(joined_df, skewed.join(right_df, "key"))
        key_partitions = joined_df.select("key", F.spark_partition_id()).distinct()
        assert key_partitions.filter("key = 'hot'").count() > 1


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_table_is_broadcast_only_when_small(
    spark, skewed, max_bytes, is_broadcast
):
    joined_df = skewed.join(
        prepare_lookup_table(skewed.groupBy("key").count(), max_bytes), "key"
    )
    conflicting_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1 if is_broadcast else 10**9
    }
    with session_settings(spark, conflicting_conf):
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("max_bytes", [10_000, 100])
def test_symbol_filter_result_is_independent_of_broadcast_limit(
    spark, skewed, max_bytes
):
    bars = skewed.selectExpr("key AS symbol", "rank_by").distinct()
    symbols = create_local_dataframe(
        spark, [("hot",), ("hot",), ("3",), ("absent",)], "symbol string"
    )
    assert_same_rows(
        filter_by_symbols(bars, symbols, max_bytes),
        bars.filter("symbol IN ('hot', '3')"),
    )


def test_transform_is_selected_by_group_size(skewed):
    df = skewed.filter("key IS NOT NULL")
    result = apply_by_group_size(
        df,
        ["key"],
        1000,
        small=lambda group: group.withColumn("is_large", F.lit(False)),
        large=lambda group: group.withColumn("is_large", F.lit(True)),
    )
    expected = df.selectExpr("*", "key = 'hot' AS is_large")
    assert_same_rows(result.select(*expected.columns), expected)
