"""Film recommendations based on each customer's category preferences.

In this mixture model, a customer picks a catalog segment (column `shelf`) by preference weight (`taste`),
then a film by its probability within that segment (`appeal`). Each category is a segment, and a global
segment covers the whole catalog. A rental's segment is latent, so both parameters are fitted by expectation
maximisation (EM), as in probabilistic latent semantic analysis (Hofmann, 1999). A film's score is the
maximum of `taste * appeal` over its segments.

The ranking within a segment is the same for all customers. A customer's top films are therefore among
the top entries of their segments, which gives the exact top k without scoring every customer-film pair.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    grouping,
    lit,
    log,
    lower,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    transform,
    transform_values,
    trim,
    try_divide,
    when,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.joins import skew_join, stack
from tablekeep.operators.ranking import top_k_per_key
from tablekeep.operators.sequences import join_top_entries, number_rows, rank_within_key
from tablekeep.plans.rental import views
from tablekeep.sources.parquet import MaterializedTable
from tablekeep.sources.scratch import materialize, release, short_lived, snapshot
from tablekeep.sources.tables import Tables

GLOBAL_SEGMENT = ""
# Smoothing pseudo-counts: per customer for the global segment, and per film for each of its segments.
CUSTOMER_PRIOR = 2.0
FILM_PRIOR = 0.1
# EM stops when an iteration improves the mean log-likelihood per rental by less than this.
TOLERANCE = 0.02


def _build_film_segments(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each film's segment IDs (`shelves`) and an ID-to-name lookup. Integer IDs reduce shuffle size."""
    categories = transform(array_compact("categories"), lambda name: lower(trim(name)))
    segments = array_union(coalesce(categories, array()), array(lit(GLOBAL_SEGMENT)))
    exploded = films.select("film_id", explode(segments).alias("name"))
    lookup = number_rows(
        exploded.select("name").distinct(), ["name"], "shelf"
    ).selectExpr("name", "int(shelf) shelf")
    return (
        skew_join(exploded, lookup, ["name"])
        .groupBy("film_id")
        .agg(expr("collect_list(shelf) shelves")),
        lookup,
    )


def _with_segment_names(df: DataFrame, segment_names: DataFrame) -> DataFrame:
    return (
        skew_join(df, segment_names, ["shelf"])
        .withColumn("shelf", col("name"))
        .select(*df.columns)
    )


def _side_by_side(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return one row per key, with `value_column` collected into a small map keyed by segment ID."""
    entries = sort_array(collect_list(struct("shelf", value_column)))
    return (
        df.repartition(key)
        .groupBy(key)
        .agg(map_from_entries(entries).alias(value_column))
    )


def _with_prior(preference: Column, segment_id: Column) -> Column:
    """Add the customer prior to the global segment, which has ID 1 because its name sorts first."""
    return preference + when(segment_id == 1, CUSTOMER_PRIOR).otherwise(0.0)


def _initial_responsibilities(
    history: DataFrame, film_segments: DataFrame
) -> DataFrame:
    """Initialise each rental's responsibilities (`credit`) uniformly across its film's segments."""
    joined = skew_join(history, film_segments, ["film_id"])
    uniform_exprs = (
        "explode(shelves) AS shelf",
        "1 / size(shelves) AS credit",
        "1D AS likelihood",
    )
    return joined.selectExpr("customer_id", "film_id", *uniform_exprs)


def _compute_responsibilities(
    history: DataFrame, preferences: DataFrame, film_probs: DataFrame
) -> DataFrame:
    """E-step: compute each rental's segment responsibilities (`credit`) and `likelihood` up to a per-customer constant.

    Each rental stays a single row, regardless of its segment count, and is exploded only after the last shuffle.
    """
    rentals = skew_join(
        history, _side_by_side(film_probs, "film_id", "appeal"), ["film_id"]
    )
    joined = skew_join(
        rentals, _side_by_side(preferences, "customer_id", "taste"), ["customer_id"]
    )
    weights = transform_values(
        "appeal",
        lambda segment, prob: _with_prior(col("taste")[segment], segment) * prob,
    )
    joined = joined.select("customer_id", "film_id", weights.alias("chances"))
    scored = joined.withColumn(
        "likelihood", aggregate(map_values("chances"), lit(0.0), lambda acc, x: acc + x)
    )
    exploded = scored.select(
        "customer_id",
        "film_id",
        "likelihood",
        explode_outer("chances").alias("shelf", "chance"),
    )
    # Every film has a segment, so explode_outer is safe. A plain explode would evaluate `chances` twice more to check.
    return exploded.withColumn("credit", col("chance") / col("likelihood")).drop(
        "chance"
    )


def _aggregate_responsibilities(
    responsibilities: DataFrame,
) -> tuple[MaterializedTable, float]:
    """Return responsibility sums and counts by (segment, customer) and (segment, film), and the mean log-likelihood.

    A single pass computes all of them without materializing the input. Decimal sums keep the totals deterministic.
    """
    mean_log_likelihood = coalesce_zero(
        try_divide(F.sum(col("credit") * log("likelihood")), F.sum("credit"))
    )
    observed = responsibilities.observe(
        observation := Observation(), mean_log_likelihood.alias("fit")
    )
    rounded = observed.withColumn("credit", col("credit").cast("decimal(7,6)"))
    grouped = rounded.groupingSets(
        [["shelf", "customer_id"], ["shelf", "film_id"]],
        "shelf",
        "customer_id",
        "film_id",
    )
    is_film_group = (grouping("film_id") == 0).alias("of_film")
    totals = snapshot(
        grouped.agg(
            is_film_group, count("*").alias("seen"), F.sum("credit").alias("total")
        )
    )
    return totals, observation.get["fit"] if totals.count else 0.0


def _estimate_parameters(
    totals: DataFrame, film_segments: DataFrame
) -> tuple[DataFrame, MaterializedTable]:
    """M-step: estimate customer preferences (without their prior) and film probabilities from responsibility totals."""
    preferences = totals.filter("NOT of_film").selectExpr(
        "customer_id", "shelf", "seen", "total AS taste"
    )
    prior = lit(FILM_PRIOR).cast("decimal(7,6)").alias("total")
    counts = stack(
        [
            totals.filter("of_film"),
            film_segments.select("film_id", explode("shelves").alias("shelf"), prior),
        ]
    )
    with short_lived(
        counts.groupBy("shelf", "film_id").agg(F.sum("total").alias("draw"))
    ) as by_film:
        with short_lived(
            by_film.rows.groupBy("shelf").agg(
                F.sum("draw").cast("double").alias("traffic")
            )
        ) as by_segment:
            joined = skew_join(by_film.rows, by_segment.rows, ["shelf"])
            return preferences, snapshot(
                joined.selectExpr("shelf", "film_id", "draw / traffic AS appeal")
            )


def fit_model(
    history: DataFrame, films: DataFrame, tolerance: float = TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Fit per-segment preferences (`taste`) and film probabilities (`appeal`) on distinct customer-film pairs.

    EM iterates until the mean log-likelihood of `history` improves by less than `tolerance`.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    film_segments_df, names = _build_film_segments(films)
    with short_lived(film_segments_df) as film_segments:
        totals, log_lik = (
            _aggregate_responsibilities(
                _initial_responsibilities(history, film_segments.rows)
            )[0],
            -math.inf,
        )
        while True:
            preferences, film_probs = _estimate_parameters(
                totals.rows, film_segments.rows
            )
            new_totals, new_log_lik = _aggregate_responsibilities(
                _compute_responsibilities(history, preferences, film_probs.rows)
            )
            if new_log_lik - log_lik < tolerance:
                release(new_totals)
                preferences = preferences.withColumn(
                    "taste", _with_prior(col("taste"), col("shelf"))
                )
                return _with_segment_names(preferences, names), _with_segment_names(
                    film_probs.rows, names
                )
            release(totals, film_probs)
            totals, log_lik = new_totals, new_log_lik


def recommend(
    history: DataFrame, preferences: DataFrame, film_probs: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top `k` films by `score` with their `rank_no`, excluding films in their `history`."""
    ranked = rank_within_key(
        film_probs.withColumn("dullness", -col("appeal")),
        "shelf",
        ["dullness", "film_id"],
    )
    ranked = materialize(ranked.drop("dullness"))
    score = col("taste") * col("appeal")
    requests = preferences.withColumn("wanted", col("seen") + k)
    # A segment's top `wanted` films include at least `k` unseen ones, so lower scores can be pruned.
    cutoffs = requests.join(
        ranked.withColumnRenamed("place", "wanted"), ["shelf", "wanted"], "left"
    )
    thresholds = cutoffs.groupBy("customer_id").agg(
        coalesce_zero(F.max(score)).alias("bar")
    )
    # Prune segments whose top film scores below the customer's threshold.
    top_films = materialize(ranked.filter("place = 1").select("shelf", "appeal"))
    eligible = skew_join(
        requests.join(thresholds, "customer_id"), top_films, ["shelf"]
    ).filter(score >= col("bar"))
    candidates = (
        join_top_entries(eligible.drop("seen", "appeal"), ranked, "shelf")
        .filter(score >= col("bar"))
        .groupBy("customer_id", "film_id")
        .agg(F.max(score).alias("score"))
        .join(history, ["customer_id", "film_id"], "left_anti")
    )
    return top_k_per_key(candidates, ["customer_id"], [desc("score"), "film_id"], k)


def recommend_films(
    spark: SparkSession, input_dir: str, k: int = 10, tolerance: float = TOLERANCE
) -> DataFrame:
    """For each customer with rental history, recommend the top `k` stocked films they have not rented yet."""
    tables = Tables(spark, input_dir)
    history = materialize(
        views.rented_films(tables).select("customer_id", "film_id").distinct()
    )
    stocked_films = tables["film"].join(
        views.copies(tables).select("film_id").distinct(), "film_id", "left_semi"
    )
    recommendations = recommend(
        history, *fit_model(history, stocked_films, tolerance), k
    )
    return recommendations.join(tables["film"], "film_id").select(
        "customer_id", "rank_no", "film_id", "title", "score"
    )
