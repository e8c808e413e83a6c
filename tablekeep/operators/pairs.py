"""Exact set-overlap and interval self-joins that avoid comparing all pairs within a group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tablekeep.functions.times import instant, seconds_between
from tablekeep.operators.joins import skew_join
from tablekeep.sources.scratch import materialize

MEMBERS_PER_BLOCK = 1_000
# The finest time grid cells span one second. Cell width grows by a factor of 2**BITS_PER_LEVEL
# per level, so a dozen levels cover any interval.
BITS_PER_LEVEL = 4
GRID_ORIGIN = date(1970, 1, 1)


def pairs_sharing_groups(
    memberships: DataFrame,
    member: str,
    group: str,
    label: str,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Find pairs of members (`first` < `second`) with at least two groups in common.

    `memberships` must be distinct, and `label` must be an attribute of the group. Returns the number of
    `shared` groups and their `lowest_label` and `highest_label`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): the smaller of two shared groups cannot
    be either member's largest. Each member's largest group is therefore excluded from candidate
    generation, so a huge group only pairs members that also belong to a larger one. This misses at most
    one shared group, the smaller of the two members' largest, which one lookup per pair recovers.
    """
    edges = materialize(
        memberships.select(member, group, label).toDF("member", "group", "label")
    )
    with_group_size = skew_join(
        edges, edges.groupBy("group").agg(count("*").alias("size")), ["group"]
    )
    largest_groups = with_group_size.groupBy("member").agg(
        F.max(struct("size", "group")).alias("largest")
    )
    prefix_edges = materialize(
        skew_join(edges, largest_groups, ["member"]).filter(
            "`group` <> largest.`group`"
        )
    )
    first_is_smaller = col("first_largest") < col("second_largest")
    candidate_pairs = (
        _generate_pairs_by_block(prefix_edges, members_per_block)
        .groupBy(
            "first",
            "second",
            when(first_is_smaller, col("second"))
            .otherwise(col("first"))
            .alias("member"),
            least("first_largest", "second_largest")["group"].alias("group"),
        )
        .agg(
            count("*").alias("shared"),
            F.min("label").alias("lowest"),
            F.max("label").alias("highest"),
        )
    )
    return (
        skew_join(
            candidate_pairs,
            edges.withColumn("restored", lit(1)),
            ["member", "group"],
            "left",
        )
        .selectExpr(
            "first",
            "second",
            "shared + coalesce(restored, 0) AS shared",
            "least(lowest, label) AS lowest_label",
            "greatest(highest, label) AS highest_label",
        )
        .filter("shared >= 2")
    )


def _generate_pairs_by_block(edges: DataFrame, members_per_block: int) -> DataFrame:
    """Pair the remaining members of each group, salting the join key by block to spread out large groups."""
    block_counts = edges.groupBy("group").agg(
        ceil(count("*") / members_per_block).alias("blocks")
    )
    edges = skew_join(edges, block_counts, ["group"])
    left = edges.selectExpr(
        "`group`",
        "pmod(xxhash64(member), blocks) AS block",
        "member AS first",
        "largest AS first_largest",
        "label",
    )
    right = edges.selectExpr(
        "`group`",
        "explode(sequence(0, blocks - 1)) AS block",
        "member AS second",
        "largest AS second_largest",
    )
    # Force a sort-merge join: a broadcast would limit parallelism to the possibly few tasks that read these rows.
    return left.hint("merge").join(right, ["group", "block"]).filter("first < second")


def overlapping_pairs(
    intervals: DataFrame, key: str, id_column: str, start: str, end: str
) -> DataFrame:
    """Find pairs of rows with the same key and overlapping intervals, as structs `first` and `second` in id order.

    Intervals that only share an endpoint do not overlap, and those that do not end after they start are ignored.

    Time is bucketed into a hierarchy of increasingly coarse grids. Each interval is indexed at the level
    where it spans at most two cells, and probes that level and every coarser level in use. This spreads
    a hot key across its cells, and neither very short nor very long intervals cause a row explosion.
    """
    columns = [column for column in intervals.columns if column != key]
    spans = intervals.filter(col(end) > col(start)).select(
        key,
        struct(*columns).alias("row"),
        seconds_between(instant(GRID_ORIGIN), col(start)).alias("opens"),
        seconds_between(instant(GRID_ORIGIN), col(end)).alias("closes"),
    )
    spans = spans.withColumn(
        "own_level", expr(f"int(ceil(log2(closes - opens + 1) / {BITS_PER_LEVEL}))")
    )
    levels = [level for (level,) in spans.select("own_level").distinct().collect()]

    def to_cell(seconds_sql: str) -> Column:
        return expr(f"shiftright({seconds_sql}, level * {BITS_PER_LEVEL})")

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cell", explode(sequence(to_cell("opens"), to_cell("closes")))
        ).drop("closes")

    indexed = explode_cells(spans.withColumnRenamed("own_level", "level"))
    indexed = indexed.withColumnsRenamed({"row": "other", "opens": "other_opens"})
    probes = spans.withColumn("level", explode(lit(levels).cast("array<int>"))).filter(
        "level >= own_level"
    )
    row, other = col("row"), col("other")
    in_id_order = row[id_column] < other[id_column]
    return (
        explode_cells(probes)
        .hint("merge")
        .join(indexed, [key, "level", "cell"])
        .filter((row[start] < other[end]) & (other[start] < row[end]))
        # Deduplicate: a pair can match in two cells and, on the same level, in both directions.
        # Keep one match, in the cell where the overlap starts.
        .filter(
            (col("cell") == to_cell("greatest(opens, other_opens)"))
            & (expr("level > own_level") | in_id_order)
        )
        .select(
            key,
            when(in_id_order, row).otherwise(other).alias("first"),
            when(in_id_order, other).otherwise(row).alias("second"),
        )
    )
