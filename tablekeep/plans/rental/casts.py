"""Actor career statistics and co-star graph analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.graphs import bfs_distances
from tablekeep.operators.pairs import pairs_sharing_groups
from tablekeep.plans.rental import views
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.tables import Tables


def actor_career_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each actor's film count, active years and longest career gap, with the year that gap began."""
    tables = Tables(spark, input_dir)
    gap, year = col("gap"), col("release_year")
    careers = (
        views.appearances(tables)
        .groupBy("actor_id", "release_year")
        .agg(count_distinct("film_id").alias("films"))
        .withColumn("gap", views.years_to_next_film())
        .groupBy("actor_id")
        .agg(
            F.sum("films").alias("films"),
            count(year).alias("active_years"),
            F.min(year).alias("first_release_year"),
            F.max(year).alias("last_release_year"),
            coalesce_zero(F.max(gap)).alias("longest_inactivity_years"),
            min_by(year, when(gap.isNotNull(), struct(-gap, year))).alias(
                "gap_start_year"
            ),
        )
    )
    actors = views.people_with_role(tables, "actor").select("actor_id")
    return actors.join(careers, "actor_id", "left").fillna(0, ["films", "active_years"])


def costar_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of actors who share at least two films, with those films' first and last release years."""
    film_actors = views.appearances(Tables(spark, input_dir)).distinct()
    pairs = pairs_sharing_groups(film_actors, "actor_id", "film_id", "release_year")
    return pairs.toDF(
        "first_actor_id", "second_actor_id", "shared_films", "first_year", "last_year"
    )


def costar_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each actor's co-star graph distance from the actor with the most films, or null if unreachable."""
    film_actors = Tables(spark, input_dir)["film_actor"]
    film_counts = film_actors.groupBy("actor_id").agg(
        count_distinct("film_id").alias("films")
    )
    source_rows = (
        film_counts.orderBy(desc("films"), "actor_id").select("actor_id").take(1)
    )
    distances = bfs_distances(
        film_actors,
        "actor_id",
        "film_id",
        literal_rows(spark, source_rows, "actor_id bigint"),
    )
    source_id = lit(source_rows[0].actor_id if source_rows else None).cast("bigint")
    return (
        film_actors.select("actor_id")
        .distinct()
        .join(distances, "actor_id", "left")
        .select("actor_id", source_id.alias("centre_actor_id"), "distance")
    )
