from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablekeep.plans.rental import reports
from tablekeep.plans.rental.normalized import create_rental_schema
from tablekeep.sources import results
from tablekeep.sources.parquet import write_folder
from tablekeep.sources.tables import Tables
from tests.comparison import sorted_tuples, tuples
from tests.helpers import Stopped, get_executed_plan, settings


def test_titles_take_both_boundary_years_and_merge_only_exact_repeats(spark, awkward):
    assert tuples(reports.report_titles_in_category(spark, awkward)) == [
        ("Twin",),
        ("twin",),
    ]


def test_store_revenue_keeps_stores_at_one_address_apart(spark, awkward):
    earning = [
        (1, "1 Quay Unit 2", Decimal("120.10")),
        (3, "3 Main Road ", Decimal("104.00")),
        (2, "1 Quay Unit 2", Decimal("0.00")),
    ]
    assert tuples(reports.report_store_revenue(spark, awkward)) == earning
    idle = (4, "4 Main Road", Decimal("0.00"))
    assert tuples(reports.report_store_revenue(spark, awkward, include_empty=True)) == [
        *earning,
        idle,
    ]


def test_store_revenue_reads_only_the_payments_and_columns_it_needs(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.report_store_revenue(spark, sample))
    assert "GreaterThanOrEqual(payment_date,2017-04-01" in plan
    assert "ReadSchema: struct<rental_id:bigint,inventory_id:bigint>" in plan


def test_the_last_store_comes_from_the_latest_payment_that_reaches_one(spark, awkward):
    last_stores = {
        row.staff_id: row.last_store_2017
        for row in reports.report_top_staff(spark, awkward).collect()
    }
    assert last_stores == {20: "1 Quay Unit 2", 21: "3 Main Road ", 22: None}


def test_the_longest_gap_ignores_null_years_and_repeated_links(spark, awkward):
    gaps = reports.report_longest_gap(spark, awkward, include_empty=True).select(
        "actor_id", "longest_inactivity_years"
    )
    assert tuples(gaps) == [(11, 16), (10, 5), (12, 1), (14, 0), (13, 0)]


def test_include_empty_lists_those_with_nothing_to_count(spark, awkward):
    assert tuples(reports.report_actor_recency(spark, awkward, include_empty=True))[
        0
    ] == (14, "No", "Film", None, None)
    assert tuples(reports.report_top_actors(spark, awkward, k=3, include_empty=True))[
        2
    ] == (3, 14, "No", "Film", 0)
    assert tuples(reports.report_top_rentals(spark, awkward, k=6, include_empty=True))[
        5
    ] == (6, 5, " Padded", 0, "0+")


def test_a_run_publishes_all_reports_as_plain_parquet_or_leaves_the_earlier_ones(
    spark, awkward, output, monkeypatch
):
    def published() -> dict[str, list[tuple]]:
        return {
            job.__name__: sorted_tuples(pq.read_table(f"{output}/{job.__name__}"))
            for job in reports.REPORTS
        }

    def write_then_stop(rows, folder):
        written = write_folder(rows, folder)
        if folder.endswith("report_longest_gap"):
            raise Stopped
        return written

    summary = tuples(reports.run_rental_reports(spark, awkward, output))
    first = published()
    assert first == {
        report.__name__: sorted_tuples(report(spark, awkward))
        for report in reports.REPORTS
    }
    assert summary == [
        (no, job.__name__, len(first[job.__name__]))
        for no, job in enumerate(reports.REPORTS, start=1)
    ]

    parameters = {"report_top_staff": {"year": 2018, "k": 1}}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(results, "write_folder", write_then_stop)
        reports.run_rental_reports(spark, awkward, output, parameters)
    assert published() == first

    reports.run_rental_reports(spark, awkward, output, parameters)
    best = [(1, 20, "Sam", "Clerk", Decimal("119.60"), "1 Quay Unit 2")]
    assert published() == first | {"report_top_staff": best}
    assert tuples(spark.read.parquet(f"{output}/report_top_staff")) == best


def test_parameters_for_an_unknown_report_are_refused(spark, awkward):
    with pytest.raises(ValueError, match="top_cats"):
        reports.run_rental_reports(spark, awkward, parameters={"top_cats": {}})


def test_plain_sql_on_the_normalized_tables_agrees_with_a_report(
    spark, awkward, output
):
    create_rental_schema(spark, awkward, "shop", output)
    titles = spark.sql(
        "SELECT DISTINCT title FROM film JOIN film_category USING (film_id) JOIN shop.category "
        "USING (category_id) WHERE name ILIKE 'drama' AND release_year = 2017"
    )
    report = reports.report_titles_in_category(spark, awkward, "drama", (2017, 2017))
    assert tuples(titles) == tuples(report) == [("Twin",)]
    keys = {spec.name: spec.primary_key for spec in Tables(spark, output).declared()}
    assert (keys.pop("film_actor"), keys.pop("film_category")) == (
        ("actor_id", "film_id"),
        ("film_id", "category_id"),
    )
    assert [key == (f"{name}_id",) for name, key in keys.items()] == [True] * 11
