"""Predict the probability of a late return from features available at booking time.

The logistic regression uses three features: the historical late rate for the rental duration,
the customer's deviation from that rate, and the day of the week.
"""

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, log, weekday

from tablekeep.functions.times import add_days, instant
from tablekeep.functions.values import coalesce_zero
from tablekeep.operators.joins import skew_join
from tablekeep.plans.rental import views
from tablekeep.sources.literals import literal_rows
from tablekeep.sources.scratch import materialize, snapshot
from tablekeep.warehouse import Warehouse

TRAIN_BEFORE = date(2020, 1, 1)
MODEL_NOTE = "lateness model"
# Smoothing pseudo-count that shrinks rates based on few rentals toward the average.
PRIOR_RENTALS = 4
REGULARISATION = 0.001


def _customer_lateness_bias(residual_sum: Column, rental_count: Column) -> Column:
    """Return the smoothed difference between a customer's actual and expected late rates, rounded to 0.01."""
    return F.round(
        coalesce_zero(residual_sum) / (coalesce_zero(rental_count) + PRIOR_RENTALS), 2
    )


def _features() -> Column:
    late_rate = col("late_share")
    weekday_one_hot = [(col("weekday") == day).cast("double") for day in range(7)]
    return array_to_vector(
        array(log(late_rate / (1 - late_rate)), "habit", *weekday_one_hot)
    )


def _aggregate_training_examples(
    rentals: DataFrame, customer_stats: DataFrame
) -> DataFrame:
    """Group identical examples with a `count` weight, so the training set does not grow with the rental count.

    The customer bias is computed leave-one-out to match scoring, where a rental is not in the customer's history.
    """
    customer_bias = _customer_lateness_bias(
        col("excess") - col("own_excess"), col("rentals") - 1
    )
    examples = skew_join(rentals, customer_stats, ["customer_id"])
    return examples.groupBy(
        "late_share", customer_bias.alias("habit"), "weekday", "late"
    ).count()


def train(db: Warehouse, examples: DataFrame) -> None:
    """Fit the model on rentals labelled `late`, and commit it together with its two lookup tables."""
    columns = [
        "customer_id",
        "rental_duration",
        "weekday(rental_date) AS weekday",
        "double(late) AS late",
    ]
    history = snapshot(examples.selectExpr(*columns), late=coalesce_zero(F.sum("late")))
    base_rate = (history.figures["late"] + 1) / (history.count + 2)
    late_rate = (F.sum("late") + PRIOR_RENTALS * base_rate) / (
        count("*") + PRIOR_RENTALS
    )
    with db.transaction():
        db.create_as(
            "lateness_by_period",
            history.rows.groupBy("rental_duration").agg(late_rate.alias("late_share")),
        )
        rentals = history.rows.join(db["lateness_by_period"], "rental_duration")
        rentals = rentals.withColumn("own_excess", col("late") - col("late_share"))
        stats = rentals.groupBy("customer_id").agg(
            F.sum("own_excess").alias("excess"), count("*").alias("rentals")
        )
        grouped = _aggregate_training_examples(
            rentals, db.create_as("lateness_by_customer", stats).rows
        )
        # Add one synthetic average example per class so the fit is defined even with little or no history.
        priors = literal_rows(
            db.spark,
            [(base_rate, 0.0, -1, late, 1) for late in (0.0, 1.0)],
            grouped.schema.toDDL(),
        )
        train_df = materialize(grouped.unionByName(priors)).withColumn(
            "features", _features()
        )
        model = LogisticRegression(
            labelCol="late", weightCol="count", regParam=REGULARISATION, tol=1e-4
        ).fit(train_df)
        path = f"lateness_model/{uuid4().hex}"
        model.save(f"{db.folder}/{path}")
        db.note(MODEL_NOTE, {"path": path, "late_share": base_rate})


def score(db: Warehouse, rentals: DataFrame) -> DataFrame:
    """Add the saved model's predicted `probability`, using only `customer_id`, `rental_date` and `rental_duration`."""
    metadata = db.noted(MODEL_NOTE)
    model = LogisticRegressionModel.load(f"{db.folder}/{metadata['path']}")
    rentals_with_rates = rentals.join(
        db["lateness_by_period"], "rental_duration", "left"
    )
    features = (
        skew_join(
            rentals_with_rates, db["lateness_by_customer"], ["customer_id"], "left"
        )
        .fillna(metadata["late_share"], ["late_share"])
        .withColumns(
            {
                "habit": _customer_lateness_bias(col("excess"), col("rentals")),
                "weekday": weekday("rental_date"),
            }
        )
        .withColumn("features", _features())
    )
    return model.transform(features).select(
        *rentals.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_late_returns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on returned rentals booked before `train_before`, save the model, and score the later ones."""
    db = Warehouse(spark, output_dir, input_dir)
    is_late = col("return_date") > add_days(col("rental_date"), col("rental_duration"))
    returned = (
        views.rented_films(db, "rental_duration")
        .dropna(subset=["return_date"])
        .withColumn("late", is_late)
    )
    is_training = col("rental_date") < instant(train_before)
    train(db, returned.filter(is_training))
    return score(db, returned.filter(~is_training)).select(
        "rental_id", "late", "probability"
    )
