"""Unions and skew-tolerant equi-joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, explode, floor, isnull, lit, lower

from tablekeep.functions.numbers import is_integer
from tablekeep.functions.values import is_true
from tablekeep.operators.bloom import bloom_prefilter, bloom_split, should_prefilter
from tablekeep.session import fits_broadcast

# A batch's ids are bucketed into log-scale cells (about 22,000 cover all 64-bit integers),
# which are then merged into a few ranges.
CELLS_PER_LOG_UNIT = 256
ID_RANGES = 16


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def count_rows_by_name(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each DataFrame in a single job. Returns one row with a column per name."""
    tagged = reduce(
        DataFrame.union,
        (df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(frames.values())),
    )
    return tagged.selectExpr(
        *(f"count_if(tag = {tag}) AS `{name}`" for tag, name in enumerate(frames))
    )


def _hide_partitioning(
    df: DataFrame, columns: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    """Select `columns`, wrapping the join keys in an identity expression that is opaque to the optimizer."""
    return df.selectExpr(
        *(
            (
                f"least(`{column}`, `{column}`) AS `{column}`"
                if column in keys
                else f"`{column}`"
            )
            for column in columns
        )
    )


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `other` so that adaptive query execution (AQE) can split skewed partitions of `df`.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next operator
    does not rely on the join's partitioning. An aggregation on the join keys immediately before or
    after the join silently disables the optimization. This function prevents both cases.
    """
    left, right = (_hide_partitioning(side, side.columns, keys) for side in (df, other))
    joined = left.join(right, list(keys), how)
    return _hide_partitioning(joined, dict.fromkeys(df.columns + joined.columns), keys)


def nullable_key_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `skew_join` on keys that are often null. Rows with a null key bypass the join and its shuffle.

    `df` is scanned twice, so it should be read directly from files.
    """
    has_null_key = reduce(or_, map(isnull, keys))
    return stack(
        [
            skew_join(df.filter(~has_null_key), other, keys, "left"),
            df.filter(has_null_key),
        ]
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row whose keys occur in `other`, once. Null keys never match."""
    return skew_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`, including rows with a null key."""
    return skew_join(df, other.select(*keys).distinct(), keys, "left_anti")


def bloom_semi_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join a large table to a batch, using a broadcast or Bloom filter so that few unmatched rows are shuffled."""
    if fits_broadcast(batch_keys := batch.select(*keys)):
        return skew_join(table, batch_keys, keys, "left_semi")
    return semi_join(bloom_prefilter(table, batch_keys, keys), batch_keys, keys)


def prefilter_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a subset of the table's keys that is sufficient for an exact semi or anti join from `batch`.

    Unless all keys can be broadcast, they are filtered during the scan by a Bloom filter of the batch's keys.
    Shuffle size then scales with the batch rather than the table.
    """
    table_keys = table.select(*keys)
    return (
        table_keys
        if fits_broadcast(table_keys)
        else bloom_prefilter(table_keys, batch, keys).distinct()
    )


def prefilter_rows(
    table: DataFrame, key: str, batch: DataFrame, *foreign_keys: str
) -> DataFrame:
    """Prefilter `table` to rows whose `key` appears in any of the batch's `foreign_keys` (by default, its `key`).

    The result may include extra rows but never misses a match, so lookups against it are exact. A Bloom filter
    of the batch is applied unless the table can be broadcast or the batch is too large for filtering to pay off.
    """
    if fits_broadcast(table):
        return table
    batch_keys = batch.select(explode(array(*(foreign_keys or [key]))).alias(key))
    return (
        bloom_prefilter(table, batch_keys, [key])
        if should_prefilter(table, batch_keys)
        else table
    )


def split_join_candidates(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows that cannot match `batch`, and so can bypass the join, and rows that might match.

    At the cost of a second scan, a rewrite then shuffles little more than the changed rows, and the rest keep their
    order. No rows bypass the join if either side can be broadcast. Materialize a batch with nondeterministic keys
    first, or some of its matches will be missed.
    """
    if fits_broadcast(batch) or fits_broadcast(table):
        return table.limit(0), table
    return bloom_split(table, batch, keys)


def anti_join_stored(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` with no match in `table`, which may be much larger."""
    return skew_join(batch, prefilter_keys(table, batch, keys), keys, "left_anti")


def flag_matching(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's keys occur in `other`."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_column, lit(True))
    return skew_join(df, flagged_keys, keys, "left").withColumn(
        flag_column, is_true(col(flag_column))
    )


def prune_by_id_ranges(table: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Filter `table` to a few ranges that cover the batch's ids, and therefore every possible match.

    When ids increase with arrival time, file statistics let the scan skip most of a long history.
    """
    return table.filter(id_range_predicate(batch, id_column))


def lookup_rows(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table rows matching `batch`. A large table is also range-pruned if the first key is an integer."""
    id_dfs = [side.select(keys[0]) for side in (table, batch)]
    if all(is_integer(side.dtypes[0][1]) for side in id_dfs) and not fits_broadcast(
        id_dfs[0]
    ):
        table = prune_by_id_ranges(table, batch, keys[0])
    return bloom_semi_join(table, batch, keys)


def id_range_predicate(batch: DataFrame, id_column: str) -> Column:
    """Build a range predicate covering all ids in `batch`. The widest gaps are excluded, so outliers cost little."""
    ids = col(id_column)
    cell = floor(asinh(ids) * CELLS_PER_LOG_UNIT)
    bounds = sorted(
        row[1:]
        for row in batch.filter(ids.isNotNull())
        .groupBy(cell)
        .agg(F.min(ids), F.max(ids))
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted({0, *indices_by_gap[: ID_RANGES - 1], len(bounds)})
    ranges = (
        ids.between(bounds[start][0], bounds[stop - 1][1])
        for start, stop in zip(splits, splits[1:], strict=False)
    )
    return reduce(or_, ranges, lit(False))


def fold_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase `columns` for case-insensitive comparison or grouping."""
    return df.withColumns({column: lower(column) for column in columns})


def resolve_ids(
    df: DataFrame, table: DataFrame, name_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Replace `name_columns` with the id from a case-insensitive lookup in `table`.

    Unmatched rows are dropped; a name that matches multiple ids produces one row per id.
    """
    lookup_df = fold_case(table.select(id_column, *name_columns), name_columns)
    return skew_join(fold_case(df, name_columns), lookup_df, name_columns).drop(
        *name_columns
    )
