"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of the rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    year,
)

from tablekeep.functions.times import seconds_between
from tablekeep.plans.rental import views
from tablekeep.sources.tables import Tables

# HyperLogLog precision: 2 ** SKETCH_BITS registers give a standard error below 1%.
SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)


def approx_store_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each store's rental count and approximate distinct customer count, per year and for 'all' years.

    The 'all' rows merge the yearly sketches, so the rentals are scanned only once.
    """
    tables = Tables(spark, input_dir)
    yearly_sketches = (
        tables["rental"]
        .join(views.copies(tables), "inventory_id")
        .groupBy("store_id", year("rental_date").alias("year"))
        .agg(
            count("*").alias("rentals"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", explode(array(col("year").cast("string"), lit("all")))
        )
        .groupBy("store_id", "period")
        .agg(
            F.sum("rentals").alias("rentals"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def approx_rental_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of actual rental length in seconds, per allowed rental duration."""
    rental_seconds = seconds_between(col("rental_date"), col("return_date"))
    quantiles = percentile_approx(
        rental_seconds,
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        views.rented_films(Tables(spark, input_dir), "rental_duration")
        .filter("return_date >= rental_date")
        .groupBy("rental_duration")
        .agg(
            count("*").alias("rentals"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )
