"""Revenue analysis by store, film, category and staff member."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from tablekeep.functions.text import count_ignoring_case
from tablekeep.functions.times import Period, instant, month_start
from tablekeep.functions.values import (
    MONEY_TOTAL_TYPE,
    first_matching_condition,
    money_total,
    coalesce_zero,
)
from tablekeep.operators.joins import skew_join
from tablekeep.plans.rental import views
from tablekeep.plans.rental.reports import REVENUE_SINCE
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Tables


def store_scorecard(
    spark: SparkSession, input_dir: str, since: date = REVENUE_SINCE
) -> DataFrame:
    """Return each store's inventory and staff counts, plus its rentals, customers and revenue since a date."""
    tables = Tables(spark, input_dir)
    inventory = views.copies(tables)
    inventory_counts = inventory.groupBy("store_id").agg(
        count("*").alias("copies"), count_distinct("film_id").alias("films")
    )
    staff_counts = (
        views.people_with_role(tables, "staff")
        .groupBy("store_id")
        .agg(count("*").alias("staff_count"))
    )
    payment_totals = views.paid_per_rental(
        tables.during("payment", "payment_date", Period(first=since))
    )
    customer_id_in_period = when(
        col("rental_date") >= instant(since), col("customer_id")
    )
    rental_metrics = (
        tables["rental"]
        .join(payment_totals, "rental_id", "left")
        .join(inventory, "inventory_id")
        .groupBy("store_id")
        .agg(
            count(customer_id_in_period).alias("rentals"),
            count_distinct(customer_id_in_period).alias("customers"),
            money_total("paid").alias("revenue"),
            F.max("last_payment_date").alias("last_payment_date"),
        )
    )
    stores = tables["store"]
    for store_metrics in (inventory_counts, staff_counts, rental_metrics):
        stores = stores.join(store_metrics, "store_id", "left")
    metric_columns = (
        "copies",
        "films",
        "staff_count",
        "rentals",
        "customers",
        "revenue",
    )
    return stores.select(
        "store_id",
        *(coalesce_zero(name).alias(name) for name in metric_columns),
        "last_payment_date",
    )


def film_rental_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each film's inventory count, rental count, revenue and share of total revenue."""
    tables = Tables(spark, input_dir)
    inventory_totals = (
        tables["rental"]
        .join(views.paid_per_rental(tables["payment"]), "rental_id", "left")
        .groupBy("inventory_id")
        .agg(
            count("*").alias("rentals"),
            F.max("rental_date").alias("latest"),
            F.sum("paid").alias("paid"),
        )
    )
    film_totals = (
        views.copies(tables)
        .join(inventory_totals, "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            count("*").alias("copies"),
            F.sum("rentals").alias("rentals"),
            F.max("latest").alias("last_rental_date"),
            money_total("paid").alias("paid"),
        )
    )
    total_revenue = tables["payment"].agg(F.sum("amount").cast("double")).scalar()
    return (
        tables["film"]
        .join(film_totals, "film_id", "left")
        .select(
            "film_id",
            "title",
            coalesce_zero("copies").alias("copies"),
            coalesce_zero("rentals").alias("number_of_rentals"),
            "last_rental_date",
            coalesce_zero("paid").alias("revenue"),
            try_divide(coalesce_zero("paid").cast("double"), total_revenue).alias(
                "revenue_share"
            ),
        )
    )


def revenue_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly payments by store attribution outcome to explain revenue missing from store reports."""
    tables = Tables(spark, input_dir)
    stores = tables["store"].select("store_id", lit(True).alias("store_exists"))
    staff_stores = (
        tables["person"]
        .selectExpr("person_id AS staff_id", "store_id AS staff_store_id")
        .dropna()
    )
    outcome = first_matching_condition(
        {
            "no_rental": isnull("rental_id"),
            "missing_rental": isnull("inventory_id"),
            "missing_copy": isnull("store_id"),
            "missing_store": isnull("store_exists"),
            "own_store": col("staff_store_id") == col("store_id"),
            "other_store": lit(True),
        }
    )
    return (
        views.with_rental_inventory(tables["payment"], tables, "left")
        .join(stores, "store_id", "left")
        .join(staff_stores, "staff_id", "left")
        .groupBy(
            month_start(col("payment_date")).alias("payment_month"),
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("payments"), money_total("amount").alias("amount_total"))
    )


def category_revenue_by_month(
    spark: SparkSession,
    input_dir: str,
    categories: Sequence[str] = views.TRACKED_CATEGORIES,
) -> DataFrame:
    """Return each store's monthly revenue per category over the full payment history, filling gaps with 0."""
    tables = Tables(spark, input_dir)
    payments = tables["payment"].withColumn(
        "payment_month", month_start(col("payment_date"))
    )
    revenue_flags = {
        f"{name}_revenue": count_ignoring_case(col("categories"), name) > 0
        for name in categories
    }
    revenue_flags["total_revenue"] = lit(True)
    films = tables["film"].withColumns(revenue_flags).select("film_id", *revenue_flags)
    revenue = (
        payments.join(tables["rental"].select("rental_id", "inventory_id"), "rental_id")
        .join(views.copies(tables).join(films, "film_id"), "inventory_id")
        .groupBy("store_id", "payment_month")
        .agg(
            *(
                F.sum(when(col(name), col("amount"))).alias(name)
                for name in revenue_flags
            )
        )
    )
    months = payments.agg(
        sequence(
            F.min("payment_month"), F.max("payment_month"), expr("INTERVAL 1 MONTH")
        )
    )
    store_months = tables["store"].select("store_id", months.scalar().alias("months"))
    return (
        store_months.select("store_id", explode("months").alias("payment_month"))
        .join(revenue, ["store_id", "payment_month"], "left")
        .withColumns({name: coalesce_zero(name) for name in revenue_flags})
    )


def staff_last_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each staff member's latest payments per year, including timestamp ties, with each payment's store."""
    tables = Tables(spark, input_dir)
    payments = tables["payment"].withColumn("payment_year", year("payment_date"))
    max_dates = payments.groupBy("staff_id", "payment_year").agg(
        F.max("payment_date").alias("payment_date")
    )
    tied_payments = materialize(
        skew_join(payments, max_dates, max_dates.columns, "left_semi")
    )
    max_ids = tied_payments.groupBy("staff_id", "payment_year").agg(
        F.max("payment_id").alias("last_payment_id")
    )
    last_payments = materialize(
        skew_join(tied_payments, max_ids, ["staff_id", "payment_year"])
    )
    enriched = views.with_rental_inventory(last_payments, tables, "left")
    is_last = expr("payment_id = last_payment_id AS is_last")
    return enriched.select(
        "payment_id",
        "staff_id",
        "payment_year",
        "payment_date",
        "amount",
        is_last,
        "store_id",
    )


def underpaid_rentals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rentals whose payments total less than the film's rental rate, including rentals with no payments."""
    tables = Tables(spark, input_dir)
    return (
        views.rented_films(tables, "rental_rate")
        .join(views.paid_per_rental(tables["payment"]), "rental_id", "left")
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            col("rental_rate").alias("price"),
            coalesce_zero("payments").alias("payments"),
            coalesce_zero("paid").alias("paid"),
        )
        .filter("paid < price")
        .withColumn("owed", (col("price") - col("paid")).cast(MONEY_TOTAL_TYPE))
    )
