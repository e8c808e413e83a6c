"""Small synthetic embedding tables, including deliberately invalid rows."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tablekeep.sources.literals import literal_rows

COLUMNS = ("vec_id", "embedding", "label")


def embeddings(
    spark: SparkSession, rows, num_partitions: int = 3, kind: str = "float"
) -> DataFrame:
    return literal_rows(
        spark, rows, f"vec_id bigint, embedding array<{kind}>, label int"
    ).repartition(num_partitions)


def make_clustered_embeddings(
    seed: int,
    count: int,
    centres: int,
    spread: float,
    length: int = 16,
    labels: int = 2,
) -> list[tuple]:
    """Generate roughly unit-norm vectors clustered around random centroids, with labels independent of the clusters."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(centres, length))[rng.integers(centres, size=count)]
    vectors = (
        (vectors + spread * rng.normal(size=vectors.shape)) / math.sqrt(length)
    ).astype(np.float32)
    return [
        (vec_id, vector.tolist(), int(rng.integers(labels)))
        for vec_id, vector in enumerate(vectors)
    ]


def make_invalid_rows(first_id: int, length: int = 16) -> list[tuple]:
    """Return two rows per invalid case: a null label, a null vector, and null, NaN and infinite components."""
    valid_vector = [0.25] * length
    rows = [
        (valid_vector, None),
        (None, 0),
        *(
            ([invalid_value, *valid_vector[1:]], 0)
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    return [(first_id + i, *row) for i, row in enumerate(rows * 2)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    column_names = "id row vector space node core copies count bucket windows score rank is_anchor n_links component_id a.b"
    return df.withColumns(
        {
            name: create_map(lit(name), lit(None).cast("int"))
            for name in column_names.split()
        }
    )
