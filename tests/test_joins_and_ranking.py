from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tablekeep.operators import joins, ranking
from tablekeep.sources.literals import literal_rows
from tests.comparison import sorted_tuples, tuples
from tests.helpers import get_executed_plan, settings

# Disable broadcast joins and lower the AQE thresholds so that a few kilobytes count as a skewed partition.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id < 10000, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = df.groupBy("key").count()

    def aggregate(joined_df):
        return joined_df.groupBy("key").agg(F.max("value"), F.max("count"))

    with settings(spark, SMALL_CLUSTER_CONF):
        baseline_df = aggregate(df.join(counts_df, "key"))
        skew_join_df = aggregate(joins.skew_join(df, counts_df, ["key"]))
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert sorted_tuples(skew_join_df) == sorted_tuples(baseline_df)


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    left_df = literal_rows(
        spark, [("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    right_df = literal_rows(spark, [(1,), (1,), (None,)], "key int")
    assert sorted_tuples(joins.semi_join(left_df, right_df, ["key"])) == [("a", 1)]
    assert sorted_tuples(joins.anti_join(left_df, right_df, ["key"])) == [
        ("b", 2),
        ("c", None),
    ]
    flagged_df = joins.flag_matching(left_df, right_df, ["key"], "found")
    assert sorted_tuples(flagged_df) == [
        ("a", 1, True),
        ("b", 2, False),
        ("c", None, False),
    ]


def test_resolve_ids_returns_all_case_insensitive_matches(spark):
    df = literal_rows(
        spark, [(1, "ÉVA"), (2, "nobody"), (3, None)], "row int, name string"
    )
    lookup_df = literal_rows(
        spark, [(10, "éva"), (11, "Éva"), (12, "eva")], "id int, name string"
    )
    assert sorted_tuples(joins.resolve_ids(df, lookup_df, ["name"], "id")) == [
        (1, 10),
        (1, 11),
    ]


def test_first_and_latest_per_key_return_whole_rows_including_nulls(spark):
    rows = [("a", 1, 1, None), ("a", 2, 2, "x"), ("a", 2, 3, None), (None, 1, 4, "y")]
    rows = literal_rows(spark, rows, "key string, time int, id int, value string")
    assert sorted_tuples(ranking.first_per_key(rows, ["key"], ["time", "id"])) == [
        (None, 1, 4, "y"),
        ("a", 1, 1, None),
    ]
    assert sorted_tuples(ranking.latest_per_key(rows, ["key"], ["time", "id"]))[1] == (
        "a",
        2,
        3,
        None,
    )


def test_top_k_applies_limit_before_ranking(spark):
    top_df = ranking.top_k(
        spark.range(1_000).selectExpr("id * 2 AS value"), [desc("value")], 2
    )
    assert tuples(top_df) == [(1, 1998), (2, 1996)]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)


def test_top_k_per_key_limits_each_task_before_the_shuffle(spark):
    top_df = ranking.top_k_per_key(
        spark.range(100).selectExpr("id < 90 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert sorted_tuples(top_df) == [
        (False, 98, 2),
        (False, 99, 1),
        (True, 88, 2),
        (True, 89, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_outlier_ids_do_not_widen_pruning_ranges(spark):
    ids = [None, -(2**63), 3, *range(90_000, 90_100), 2**63 - 1]
    batch_df = literal_rows(spark, [(value,) for value in ids], "id bigint")
    assert sorted_tuples(
        joins.prune_by_id_ranges(spark.range(100_000), batch_df, "id")
    ) == [(value,) for value in ids[2:-1]]
    assert joins.prune_by_id_ranges(spark.range(5), batch_df.limit(0), "id").isEmpty()


def test_rows_with_null_key_bypass_the_join(spark):
    left_df = literal_rows(spark, [(1,), (2,), (None,)], "id bigint")
    right_df = spark.range(2).withColumn("found", lit(1))
    assert sorted_tuples(joins.nullable_key_join(left_df, right_df, ["id"])) == [
        (None, None),
        (1, 1),
        (2, None),
    ]
