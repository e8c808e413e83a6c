"""Linear trends in revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    make_date,
    month,
    try_divide,
    year,
)

from tablekeep.functions.values import coalesce_zero
from tablekeep.plans.rental import views
from tablekeep.sources.tables import Tables


def forecast_store_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares trend to each store's monthly revenue and forecast the next month.

    The series spans the store's first to last payment month, treating months without payments as 0.
    Those months contribute nothing to the sums and the series is evenly spaced, so two exact sums
    over the payments determine the fit.
    """
    tables = Tables(spark, input_dir)
    month_index = year("payment_date") * 12 + month("payment_date") - 1
    store_totals = (
        views.with_rental_inventory(tables["payment"], tables)
        .groupBy("store_id")
        .agg(
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
            F.sum("amount").alias("revenue"),
            F.sum(col("amount") * month_index).cast("decimal(36,2)").alias("moment"),
        )
    )
    month_count = col("last") - col("first") + 1
    next_month = col("last") + 1
    n = month_count.cast("double")
    # Both sums are centered on the middle month; the first uses decimals to avoid catastrophic cancellation.
    sum_xy = expr(
        "double(moment + moment - revenue * CAST(first + last AS decimal(7,0))) / 2"
    )
    sum_xx = n * (n * n - 1) / 12
    slope = coalesce_zero(try_divide(sum_xy, sum_xx))
    intercept = col("revenue").cast("double") / n - slope * (n - 1) / 2
    return store_totals.select(
        "store_id",
        month_count.alias("months"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        make_date(floor(next_month / 12), next_month % 12 + 1, lit(1)).alias(
            "forecast_month"
        ),
        (intercept + slope * n).alias("forecast"),
    )
