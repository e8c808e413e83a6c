"""Graph analytics on accepted follows between usernames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from tablekeep.operators.graphs import connected_components, symmetrize_edges, page_rank
from tablekeep.operators.paths import top_two_hop_targets
from tablekeep.plans.social.raw import follow_edges, is_kind
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables


def follow_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count followers, followed accounts and mutual follows for each user."""
    return (
        symmetrize_edges(follow_edges(Tables(spark, input_dir)["user_action"]))
        .groupBy(col("node").alias("username"), "neighbour")
        .agg(
            bool_or("outward").alias("follows"),
            bool_or(~col("outward")).alias("is_followed"),
        )
        .groupBy("username")
        .agg(
            count_if("is_followed").alias("followers"),
            count_if("follows").alias("follows"),
            count_if(col("follows") & col("is_followed")).alias("mutuals"),
        )
    )


def follow_suggestions(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Suggest the top `k` accounts for each user, ranked by the number of two-hop follow paths to them.

    Excludes accounts the user has already requested to follow, regardless of the request's status.
    """
    actions = Tables(spark, input_dir)["user_action"]
    requested = actions.filter(is_kind("follow")).selectExpr(
        "username AS src", "followed_username AS dst"
    )
    suggestions = top_two_hop_targets(
        materialize(follow_edges(actions).distinct()), requested.dropna().distinct(), k
    )
    return suggestions.selectExpr(
        "src AS username", "rank_no", "dst AS suggested_username", "paths"
    )


def follow_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's weakly connected component, identified by its smallest username."""
    edges = materialize(follow_edges(Tables(spark, input_dir)["user_action"]))
    return connected_components(edges).withColumnRenamed("node", "username")


def follow_influence(
    spark: SparkSession, input_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's influence as their normalized PageRank in the follow graph."""
    edges = follow_edges(Tables(spark, input_dir)["user_action"]).distinct()
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "username")
