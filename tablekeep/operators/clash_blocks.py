"""Block-wise resolution of interdependent unique key conflicts.

Rows linked by conflicts form a connected component, which is split into blocks of consecutive rows. Within a block, an
ordered fold tries to insert each row. Its only dependency on earlier blocks is which of its key values are already
taken. In a chain of conflicts there are few such values, so every block is evaluated for each possible case, in
parallel across all blocks and components. A second fold, over one summary per block, then selects the case that applies.

The blocks of a wide component share too many values to enumerate the cases. They are streamed in order through a single
task that tracks the taken values in a set; only this path needs Python workers. Either way, one pass resolves up to
about a million rows per component.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    getbit,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from tablekeep.operators.graphs import connected_components
from tablekeep.operators.integrity import has_null
from tablekeep.operators.joins import skew_join, stack
from tablekeep.operators.sequences import rank_within_key
from tablekeep.sources.scratch import materialize, snapshot

BLOCK_ROWS = 1_024
BLOCKS_PER_PASS = 1_024
# A block that shares this many key values with earlier blocks is evaluated 2**MAX_OPEN_VALUES times.
MAX_OPEN_VALUES = 6


def accepted_in_blocks(
    rows: DataFrame,
    keys: Sequence[Sequence[str]],
    order: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `order` of the accepted rows in each component's leading blocks. `order` must be unique in `rows`."""
    blocks = snapshot(
        _build_leading_blocks(
            materialize(_find_contested_values(rows, keys, order)), block_rows
        ),
        wide=count_if("wide"),
    )
    narrow_blocks, accepted_dfs = blocks.rows, []
    if blocks.figures["wide"]:
        wide_components = materialize(
            blocks.rows.filter("wide").select("component").distinct()
        )
        accepted_dfs.append(
            _resolve_sequentially(
                skew_join(blocks.rows, wide_components, ["component"], "left_semi")
            )
        )
        narrow_blocks = skew_join(
            blocks.rows, wide_components, ["component"], "left_anti"
        )
    case_results = materialize(
        _evaluate_block_cases(narrow_blocks.repartition("component", "block"))
    )
    selected_cases = case_results.join(
        _select_block_cases(case_results), ["component", "block", "case_no"]
    )
    return stack(
        [selected_cases.select(explode("accepted").alias("id")), *accepted_dfs]
    ).toDF(order)


def _find_contested_values(
    rows: DataFrame, keys: Sequence[Sequence[str]], order: str
) -> DataFrame:
    """Return each row's `id` and, as `claims`, the key values it shares with other rows.

    A value is identified by the ids of the first and last rows that contain it, plus the index of its key.
    """
    row_id = col(order).cast("bigint")
    claim_columns = [f"_claim_{i}" for i in range(len(keys))]
    annotated = rows
    for i, (key, name) in enumerate(zip(keys, claim_columns, strict=True)):
        value_id = struct(
            F.min(row_id).alias("first"),
            F.max(row_id).alias("last"),
            lit(i).alias("key"),
        )
        key_values = rows.filter(~has_null(key)).groupBy(*key).agg(value_id.alias(name))
        annotated = skew_join(
            annotated, key_values.filter(f"{name}.first < {name}.last"), key, "left"
        )
    return annotated.select(
        row_id.alias("id"), array_compact(array(*claim_columns)).alias("claims")
    )


def _build_leading_blocks(claims: DataFrame, block_rows: int) -> DataFrame:
    """Return each component's first blocks with their `members` and the values `inherited` from earlier blocks.

    A block is `wide` if more than `MAX_OPEN_VALUES` of its values cross either of its boundaries.
    """
    edges = claims.selectExpr(
        "id AS src", "explode(array_append(claims.first, id)) AS dst"
    )
    labelled = materialize(
        claims.join(
            connected_components(edges).selectExpr("node AS id", "component"), "id"
        )
    )
    ranked = rank_within_key(labelled, "component", ["id"]).withColumn(
        "block", expr(f"(place - 1) DIV {block_rows}")
    )
    values_sql = "array_distinct(flatten(members.claims))"
    return (
        ranked.filter(col("block") < BLOCKS_PER_PASS)
        .groupBy("component", "block")
        .agg(
            sort_array(collect_list(struct("id", "claims"))).alias("members"),
            F.max("id").alias("last_id"),
        )
        .withColumn(
            "inherited",
            expr(f"filter({values_sql}, value -> value.first < members[0].id)"),
        )
        .withColumn(
            "wide_end",
            expr(
                f"size(filter({values_sql}, value -> value.last > last_id)) > {MAX_OPEN_VALUES}"
            ),
        )
        .withColumn("wide", col("wide_end") | (size("inherited") > MAX_OPEN_VALUES))
    )


def _resolve_sequentially(blocks: DataFrame) -> DataFrame:
    """Return the `id` of each accepted row. A task keeps the taken values of one component at a time in memory."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_component, taken = None, set()
        for batch in batches:
            accepted_ids = []
            for component, row_id, values in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if component != current_component:
                    current_component, taken = component, set()
                if taken.isdisjoint(values):
                    taken.update(values)
                    accepted_ids.append(row_id)
            yield pa.record_batch({"id": pa.array(accepted_ids, pa.int64())})

    members = blocks.select("component", inline("members"))
    encoded = members.withColumn(
        "claims",
        expr("transform(claims, value -> concat(value.key, ':', value.first))"),
    )
    return (
        encoded.repartition("component")
        .sortWithinPartitions("component", "id")
        .mapInArrow(resolve_partition, "id bigint")
    )


def _evaluate_block_cases(blocks: DataFrame) -> DataFrame:
    """Evaluate each block for every subset of its inherited values that could already be taken.

    `case_no` is the subset's bitmask. Each case yields the accepted ids and the taken values carried to later blocks.
    """

    def try_insert(state: Column, member: Column) -> Column:
        new_state = _next_state(
            concat(state["taken"], member["claims"]),
            member["id"],
            state["log"],
            member["id"],
        )
        return when(arrays_overlap(state["taken"], member["claims"]), state).otherwise(
            new_state
        )

    cases = blocks.withColumn(
        "case_no", expr("explode(sequence(0, shiftleft(1, size(inherited)) - 1))")
    )
    initially_taken = F.filter("inherited", lambda _, i: getbit("case_no", i) == 1)
    return cases.withColumn(
        "end", aggregate("members", _initial_state(initially_taken), try_insert)
    ).selectExpr(
        "component",
        "block",
        "case_no",
        "last_id",
        "inherited",
        "end.taken AS handed_on",
        "end.log AS accepted",
    )


def _select_block_cases(case_results: DataFrame) -> DataFrame:
    """Fold over each component's blocks in order, selecting each `case_no` from the values taken by earlier blocks."""

    def apply_block(state: Column, block: Column) -> Column:
        def append_bit(mask: Column, value: Column) -> Column:
            return 2 * mask + array_contains(state["taken"], value).cast("int")

        case_no = aggregate(reverse(block["inherited"]), lit(0), append_bit)
        taken = array_union(state["taken"], block["handed_on"][case_no])
        return _next_state(
            taken, block["last_id"], state["log"], case_no.cast("bigint")
        )

    taken_by_case = sort_array(collect_list(struct("case_no", "handed_on")))[
        "handed_on"
    ].alias("handed_on")
    summaries = case_results.groupBy("component", "block", "last_id", "inherited").agg(
        taken_by_case
    )
    sorted_blocks = sort_array(
        collect_list(struct("block", "last_id", "inherited", "handed_on"))
    ).alias("blocks")
    cases = aggregate(
        "blocks", _initial_state(col("blocks")[0]["inherited"]), apply_block
    )["log"]
    components = summaries.groupBy("component").agg(sorted_blocks)
    return components.select("component", posexplode(cases).alias("block", "case_no"))


def _initial_state(taken: Column) -> Column:
    return struct(taken.alias("taken"), array().cast("array<bigint>").alias("log"))


def _next_state(
    taken: Column, current_id: Column, log: Column, entry: Column
) -> Column:
    """Build the next fold state. Values that do not occur after `current_id` are dropped to keep the state small."""
    open_values = F.filter(taken, lambda value: value["last"] > current_id)
    return struct(open_values.alias("taken"), array_append(log, entry).alias("log"))
