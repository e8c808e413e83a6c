"""Row numbers, running totals and lead values, without sending a whole table or key to one task.

A plain window sends all rows of a key to one task. These operators range-partition the rows into slices
of about equal size, compute within each slice, and propagate one summary per slice across the boundaries.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    from_json,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.joins import skew_join
from tablekeep.session import shuffle_partitions
from tablekeep.sources.scratch import snapshot

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
POSITION_BITS = 33
# Slices are hash-partitioned, so the load is balanced only if each partition gets several.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
ENTRIES_PER_PAGE = 16
PAGES_PER_RUN = 4_096


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], column: str, after: int = 0
) -> DataFrame:
    """Add `column` with consecutive row numbers by `order`, starting at `after` + 1.

    If `order` has no ties, the numbers do not depend on input order or partitioning. Only
    one count per shuffle partition is collected to the driver.
    """
    indexed = snapshot(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", spark_partition_id())
        .withColumn(
            "_place", monotonically_increasing_id().bitwiseAND(2**POSITION_BITS - 1)
        ),
        last=F.max("_slice"),
    )
    last_slice = indexed.figures["last"] or 0
    slice_sizes = (
        dict(indexed.rows.groupBy("_slice").count().collect()) if last_slice else {}
    )
    offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(last_slice)),
        initial=after + 1,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("_slice")]
    return indexed.rows.withColumn(column, offset + col("_place")).drop(
        "_slice", "_place"
    )


@dataclass(frozen=True)
class SlicePlan:
    """Range boundaries that split the rows of large keys into slices.

    `cuts` has one row per large key, with the sorted boundaries at which a new slice starts. There
    are `cut_count` boundaries in total, a few per shuffle partition, so they can be broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    cut_count: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the key's boundaries (`_cuts`) and binary search for `_slice`, the number at or before the row."""
        if self.keys:
            sliced = rows.join(broadcast(self.cuts), list(self.keys), "left")
        else:
            sliced = rows.withColumn("_cuts", self.cuts.scalar())
        sliced = sliced.withColumn("_slice", lit(0))
        sort_key = struct(*self.order)
        slice_id = col("_slice")
        for bit in reversed(range(self.cut_count.bit_length())):
            in_upper_half = get("_cuts", slice_id + (2**bit - 1)) <= sort_key
            sliced = sliced.withColumn(
                "_slice", when(in_upper_half, slice_id + 2**bit).otherwise(slice_id)
            )
        return sliced

    @property
    def window(self):
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)


def plan_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicePlan:
    """Compute boundaries in ascending `order` for each non-null key that would fill much of a shuffle partition.

    As in Spark's range partitioning, boundaries come from a random sample. They affect load balancing
    but never the results. `rows` needs only the key and order columns. Without keys, the whole table
    is treated as one sequence.
    """
    sample_size = (
        SAMPLES_PER_SLICE * SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    )
    samples = rows.select(*keys, struct(*order).alias("_position"))
    samples = samples.sample(
        fraction=min(1.0, sample_size / max(rows.count(), 1)), seed=0
    )
    sample_rank = row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    boundaries = snapshot(
        samples.withColumn("_slice", floor(sample_rank / SAMPLES_PER_SLICE))
        .filter(col("_slice") > 0)
        .groupBy(*keys, "_slice")
        .agg(F.min("_position").alias("_position"))
        .groupBy(*keys)
        .agg(sort_array(collect_set("_position")).alias("_cuts")),
        cuts=coalesce_zero(F.sum(size("_cuts"))),
    )
    return SlicePlan(keys, order, boundaries.rows, boundaries.figures["cuts"])


def running_totals(
    rows: DataFrame, slice_plan: SlicePlan, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per key for each entry of `totals`, up to and including the current row.

    Summing a literal 1 gives row numbers within each key. Null values count as 0.
    """
    keys = list(slice_plan.keys)
    sliced = slice_plan.assign(rows)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per slice of each split key, so at most twice the number of boundaries.
    offsets = (
        sliced.filter(col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *keys,
            "_slice",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
    )
    slice_window = slice_plan.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.drop("_cuts")
        .withColumns(
            {name: F.sum(value).over(slice_window) for name, value in totals.items()}
        )
        .join(broadcast(offsets), [*keys, "_slice"], "left")
        .select(
            *rows.columns,
            *(
                (coalesce_zero(name) + coalesce_zero(f"_carried_{name}")).alias(name)
                for name in totals
            ),
        )
    )


def successive_values(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per key and distinct non-null value, with its `row_count` and the key's `next_value`.

    Every boundary is a value in the data, so a slice's last value is followed by the next boundary.
    """
    non_null_rows = rows.filter(col(column).isNotNull())
    slice_plan = plan_slices(non_null_rows, keys, [column])
    value_counts = non_null_rows.groupBy(*keys, column).agg(
        count("*").alias("row_count")
    )
    sliced = slice_plan.assign(value_counts).withColumn(
        "_next_cut", get("_cuts", col("_slice"))[column]
    )
    next_value = coalesce(lead(column).over(slice_plan.window), "_next_cut")
    return sliced.select(*value_counts.columns, next_value.alias("next_value"))


def rank_within_key(entries: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `place`, the 1-based row number within each key in ascending `order`."""
    return running_totals(
        entries, plan_slices(entries, [key], order), {"place": lit(1)}
    )


def join_top_entries(requests: DataFrame, rankings: DataFrame, key: str) -> DataFrame:
    """Join each request to the top N ranked entries for its key, where N is its `wanted` column.

    Requests are joined to pages of consecutive ranks, so the cost scales with the number of entries
    requested rather than the size of the rankings.
    """
    paged_rankings = rankings.withColumn("_page", ceil(col("place") / ENTRIES_PER_PAGE))
    last = ceil(col("wanted") / ENTRIES_PER_PAGE)
    first = col("_page")
    # Explode page numbers in two steps with a shuffle in between to spread a very large request across tasks.
    batches = requests.withColumn(
        "_page", explode(sequence(lit(1), last, lit(PAGES_PER_RUN)))
    )
    batches = batches.repartition(*batches.columns)
    pages = batches.withColumn(
        "_page", explode(sequence(first, least(first + PAGES_PER_RUN - 1, last)))
    )
    return (
        skew_join(pages, paged_rankings, [key, "_page"])
        .filter("place <= wanted")
        .drop("_page")
    )
