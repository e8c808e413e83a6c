"""The first append to a source table copies it, and must do so exactly once even under concurrent appends."""

from functools import partial

from pyspark.sql.functions import lit

from tablekeep.session import run_concurrently
from tablekeep.warehouse import Warehouse
from tests.helpers import column, writing_plans
from tests.inputs import film


def test_concurrent_first_appends_copy_table_once_and_both_persist(
    spark, make_input, output, monkeypatch
):
    db = Warehouse(spark, output, make_input(film=[film(1)]))
    new_film_dfs = [
        db["film"].withColumn("film_id", lit(film_id)) for film_id in (2, 3)
    ]
    with writing_plans(monkeypatch) as plans, db.transaction():
        run_concurrently(spark, [partial(db.append, "film", df) for df in new_film_dfs])
    assert column(db["film"], "film_id") == [1, 2, 3]
    assert len(plans["film"]) == 3
