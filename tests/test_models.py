"""Test models on held-out data or against their expected invariants."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from tablekeep.models.lateness import predict_late_returns
from tablekeep.models.recommendations import fit_model, recommend, recommend_films
from tablekeep.models.segments import segment_customers
from tablekeep.plans.rental.views import rented_films
from tablekeep.sources.tables import Tables
from tablekeep.warehouse import Warehouse
from tests.awkward import EDGE_CASE_ROWS
from tests.comparison import run_sql, sorted_tuples, tuples
from tests.helpers import NO_BROADCASTS, column, rows_moved, settings
from tests.inputs import copy, film, payment, rental


def test_late_return_model_beats_late_rate_by_rental_duration_baseline(
    spark, larger_sample
):
    sql = """
        WITH examples AS (
            SELECT *, (return_date > rental_date + to_days(rental_duration))::INT AS late
            FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id) WHERE return_date IS NOT NULL
        )
        SELECT rental_id, late, avg(late) FILTER (year(rental_date) < 2020) OVER (PARTITION BY rental_duration)
        FROM examples QUALIFY year(rental_date) >= 2020
    """
    baseline = np.array(sorted_tuples(run_sql(sql, larger_sample)), dtype=float)
    predictions = np.array(
        sorted_tuples(predict_late_returns(spark, larger_sample)), dtype=float
    )
    assert (predictions[:, :2] == baseline[:, :2]).all()
    assert (
        np.mean((predictions[:, 2] - predictions[:, 1]) ** 2)
        < np.mean((baseline[:, 2] - baseline[:, 1]) ** 2) - 0.01
    )


def test_return_dates_of_scored_rentals_do_not_leak_into_predictions(spark, make_input):
    def predict_probabilities(return_date: str) -> list[float]:
        holdout = [
            rental(500, 9, "2020-05-01", return_date),
            rental(501, 4, "2020-05-01", return_date, customer_id=999),
        ]
        input_dir = make_input(
            **EDGE_CASE_ROWS | {"rental": EDGE_CASE_ROWS["rental"] + holdout}
        )
        return [row[2] for row in sorted_tuples(predict_late_returns(spark, input_dir))]

    baseline = predict_probabilities("2020-05-02")
    assert len(baseline) == 3
    assert all(0 < probability < 1 for probability in baseline)
    assert predict_probabilities("2020-12-01") == pytest.approx(baseline)


def test_late_probability_is_one_half_without_training_data(spark, make_input):
    input_dir = make_input(
        film=[film(1)],
        inventory=[copy(1, 1)],
        rental=[rental(1, 1, "2020-05-01", "2020-06-01")],
    )
    assert tuples(predict_late_returns(spark, input_dir)) == [
        (1, True, pytest.approx(0.5))
    ]


def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, larger_sample
):
    sql = """
        SELECT customer_id, count(*), sum(amount), max(max(payment_date)::DATE) OVER () - max(payment_date)::DATE
        FROM payment GROUP BY customer_id
    """
    customers = sorted_tuples(segment_customers(spark, larger_sample))
    assert [row[:4] for row in customers] == sorted_tuples(run_sql(sql, larger_sample))
    matrix = np.array(customers, dtype=float)
    log_features = np.log1p(matrix[:, 1:4].clip(0))
    segments = matrix[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.98
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    ("amounts", "used"),
    [([], 0), (["1"] * 7, 1), (["1"] * 50 + ["1.01", "1.02", "900", "-5"], 5)],
)
def test_few_distinct_feature_vectors_get_one_segment_each(
    spark, make_input, amounts, used
):
    payments = [
        payment(i, amount=amount, customer_id=i) for i, amount in enumerate(amounts)
    ]
    assert set(
        column(segment_customers(spark, make_input(payment=payments)), "segment")
    ) == set(range(used))


def films_by_customer(input_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"SELECT customer_id, film_id FROM rental JOIN inventory USING (inventory_id) WHERE {condition}"
    films = defaultdict(set)
    for customer_id, film_id in tuples(run_sql(sql, input_dir)):
        films[customer_id].add(film_id)
    return films


def test_recommendations_beat_popularity_baseline(spark, larger_sample, output):
    db = Warehouse(spark, output, larger_sample)
    db.replace_all(
        {
            "rental": Tables(spark, larger_sample)["rental"].filter(
                year("rental_date") < 2020
            )
        }
    )
    recommended = defaultdict(set)
    for row in recommend_films(spark, output).collect():
        recommended[row.customer_id].add(row.film_id)
    train = films_by_customer(larger_sample, "year(rental_date) < 2020")
    holdout = films_by_customer(larger_sample, "year(rental_date) >= 2020")
    assert all(
        len(recommended[customer] - seen) == 10 for customer, seen in train.items()
    )
    renter_counts = Counter(film_id for seen in train.values() for film_id in seen)
    popular_films = [film_id for film_id, _ in renter_counts.most_common()]
    baseline = {
        customer: [film_id for film_id in popular_films if film_id not in seen][:10]
        for customer, seen in train.items()
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            len(holdout[customer].intersection(films))
            for customer, films in recommendations.items()
        )

    assert count_hits(recommended) > 1.5 * count_hits(baseline)


def test_recommendations_from_pruned_candidates_match_brute_force_top_k(spark, sample):
    tables = Tables(spark, sample)
    history = rented_films(tables).select("customer_id", "film_id").distinct()
    user_factors, item_factors = fit_model(history, tables["film"])
    seen = set(tuples(history))
    scores = defaultdict(dict)
    for (customer, user_category, _, user_weight), (
        item_category,
        film_id,
        item_weight,
    ) in product(tuples(user_factors), tuples(item_factors)):
        if user_category == item_category and (customer, film_id) not in seen:
            scores[customer][film_id] = max(
                scores[customer].get(film_id, 0), user_weight * item_weight
            )
    expected = [
        (customer, *scored_film)
        for customer, film_scores in scores.items()
        for scored_film in sorted(
            film_scores.items(), key=lambda item: (-item[1], item[0])
        )[:4]
    ]
    assert sorted_tuples(
        recommend(history, user_factors, item_factors, 4).drop("rank_no")
    ) == sorted(expected)


def test_recommends_remaining_films_when_customer_has_rented_nearly_all(
    spark, make_input
):
    films = [
        film(i, categories=[["Drama"], [" drama", None], None][i % 3])
        for i in range(40)
    ]
    rentals = [rental(i, i) for i in range(37)] + [rental(100, 0, customer_id=2)]
    input_dir = make_input(
        film=films, inventory=[copy(i, i) for i in range(39)], rental=rentals
    )
    recommended = recommend_films(spark, input_dir)
    assert column(recommended.filter("customer_id = 1"), "film_id") == [37, 38]
    assert column(recommended.filter("customer_id = 2"), "rank_no") == list(
        range(1, 11)
    )


def test_training_does_not_shuffle_each_rental_once_per_category(spark):
    history = spark.range(0, 2_000, 1, 1).selectExpr(
        "id DIV 50 AS customer_id", "id % 50 AS film_id"
    )
    films = spark.range(0, 50, 1, 1).select(
        col("id").alias("film_id"), lit(list("abcdefghi")).alias("categories")
    )
    with settings(spark, NO_BROADCASTS), rows_moved(spark) as metrics:
        user_factors, item_factors = fit_model(history, films, tolerance=10)
    assert 0 < metrics["shuffled"] < 40_000
    customer_totals = user_factors.groupBy("customer_id").agg(
        F.sum("taste").alias("taste")
    )
    assert column(customer_totals, "taste") == pytest.approx([52] * 40, abs=1e-3)
    assert column(item_factors, "appeal") == pytest.approx([1 / 50] * 500)


def test_recommendations_are_empty_without_rentals(spark, empty):
    assert recommend_films(spark, empty).isEmpty()
