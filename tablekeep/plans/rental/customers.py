"""Per-customer history. The data may be skewed: the walk-in customer alone can account for a large share of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tablekeep.functions.times import Period, seconds_between
from tablekeep.functions.values import MONEY_TOTAL_TYPE, coalesce_zero
from tablekeep.operators.ranking import latest_per_key
from tablekeep.operators.sequences import plan_slices, running_totals, successive_values
from tablekeep.plans.rental import views
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables


def customer_latest_rental(
    spark: SparkSession, input_dir: str, year: int = 2017
) -> DataFrame:
    """Return every customer with their latest rental in `year`, if any, including its store and film title."""
    tables = Tables(spark, input_dir)
    rentals = tables.during("rental", "rental_date", Period.year(year)).drop(
        "staff_id", "last_update"
    )
    latest_rentals = (
        latest_per_key(rentals, ["customer_id"], ["rental_date", "rental_id"])
        .join(views.copies(tables), "inventory_id", "left")
        .join(tables["film"].select("film_id", "title"), "film_id", "left")
    )
    return (
        views.people_with_role(tables, "customer")
        .select("customer_id")
        .join(latest_rentals, "customer_id", "left")
        .select(
            "customer_id",
            "rental_id",
            "rental_date",
            "return_date",
            "store_id",
            "title",
        )
    )


def customer_rental_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's distinct rental timestamps with the next timestamp and the gap in seconds."""
    rental_times = successive_values(
        Tables(spark, input_dir)["rental"], ["customer_id"], "rental_date"
    )
    return rental_times.select(
        "customer_id",
        "rental_date",
        col("row_count").alias("rentals"),
        col("next_value").alias("next_rental_date"),
        coalesce_zero(seconds_between(col("rental_date"), col("next_value"))).alias(
            "gap_seconds"
        ),
    )


def customer_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each customer's ledger of rental charges and payment credits, with line numbers and a running balance."""
    tables = Tables(spark, input_dir)
    order_columns = ["entry_time", "is_payment", "entry_id"]
    rentals = views.rented_films(tables, "rental_rate", how="left")
    charges = rentals.selectExpr(
        "customer_id", "rental_date", "false", "rental_id", "coalesce(rental_rate, 0)"
    )
    credits = tables["payment"].selectExpr(
        "customer_id", "payment_date", "true", "payment_id", "-amount"
    )
    columns = ["customer_id", *order_columns, "amount"]
    entries = materialize(charges.toDF(*columns)).union(credits)
    slice_plan = plan_slices(entries, ["customer_id"], order_columns)
    return running_totals(
        entries, slice_plan, {"line_no": lit(1), "balance": col("amount")}
    ).select(
        when(col("is_payment"), "payment").otherwise("rental").alias("entry_kind"),
        "entry_id",
        "customer_id",
        "entry_time",
        "amount",
        "line_no",
        col("balance").cast(MONEY_TOTAL_TYPE),
    )
