"""Tests that streaming jobs produce the same tables regardless of arrival order, batch size and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tablekeep.equivalent_sql import equivalent_sql
from tablekeep.sources.tables import Tables
from tablekeep.streaming import payments, social
from tablekeep.streaming.arrivals import TriggerConfig
from tests.awkward import EDGE_CASE_ROWS
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import column, list_scratch_tables
from tests.inputs import action, add_file, payment, rental

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "streamed", "replays"),
    [
        (payments.stream_store_revenue, "payment", False),
        (payments.stream_staff_standing, "payment", False),
        (payments.stream_rental_payment_match, "payment", False),
        (payments.stream_payment_load, "payment", True),
        (social.stream_checked_comments, "post_comment", True),
        (social.stream_weekly_reactions, "user_action", True),
    ],
)
def test_stream_with_missing_checkpoint_returns_all_rows_or_fails(
    spark, make_input, output, job, streamed, replays
):
    input_dir = make_input(**EDGE_CASE_ROWS | {streamed: EDGE_CASE_ROWS[streamed][:2]})
    job(spark, input_dir, output)
    restored_dir = shutil.copytree(
        output, f"{output}-restored", ignore=shutil.ignore_patterns("_checkpoints")
    )
    add_file(input_dir, streamed, EDGE_CASE_ROWS[streamed][2:])
    for _ in range(2):
        if replays:
            assert_tables_equal(
                job(spark, input_dir, restored_dir),
                run_sql(equivalent_sql(job), input_dir),
            )
        else:
            with pytest.raises(
                StreamingQueryException, match="does not fit the stored tables"
            ):
                job(spark, input_dir, restored_dir)


def test_pending_payment_is_resolved_when_its_rental_arrives(spark, make_input, output):
    input_dir = make_input(
        payment=[payment(1, 1), payment(2, 2), payment(3, 1, time="2019-01-01")]
    )
    assert payments.stream_rental_payment_match(spark, input_dir, output).isEmpty()
    add_file(input_dir, "rental", [rental(1)])
    assert column(
        payments.stream_rental_payment_match(spark, input_dir, output), "payment_id"
    ) == [1]
    assert column(Tables(spark, output)["early_payment"], "payment_id") == [2]


def test_new_reaction_rewrites_only_seven_affected_daily_partitions(
    spark, make_input, output
):
    def make_like(action_id: int, day: int) -> dict:
        return action(
            action_id,
            "post_reaction",
            post_id=1,
            reaction="like",
            created_at=f"2019-03-{day}",
        )

    input_dir = make_input(user_action=[make_like(1, 10), make_like(2, 20)])
    files_before = set(
        social.stream_weekly_reactions(spark, input_dir, output).inputFiles()
    )
    add_file(input_dir, "user_action", [make_like(3, 20)])
    files_after = set(
        social.stream_weekly_reactions(spark, input_dir, output).inputFiles()
    )
    assert (len(files_before & files_after), len(files_after - files_before)) == (7, 7)


def test_loaded_payments_are_never_overwritten_and_replay_is_idempotent(
    spark, make_input, output
):
    first_batch = [payment(5), payment(6), payment(7, None)]
    input_dir = make_input(payment=first_batch)
    payments.stream_payment_load(spark, input_dir, output)
    add_file(
        input_dir,
        "payment",
        [payment(1), payment(2, time="2016-01-01"), payment(3, 2), payment(4, None)],
    )
    add_file(input_dir, "payment", first_batch)
    loaded_df = payments.stream_payment_load(
        spark, input_dir, output, TriggerConfig(files_per_batch=1, compact_every=3)
    )
    assert column(loaded_df, "payment_id") == [2, 3, 5]
    assert column(Tables(spark, output)["loaded_payment_refused"], "payment_id") == [
        4,
        7,
    ]
    assert len(loaded_df.inputFiles()) == 1


def test_running_stream_ingests_files_of_any_age_and_cleans_up_scratch_tables(
    spark, make_input, output
):
    def wait_for_payments(payment_count: int) -> None:
        deadline = time.monotonic() + 120
        while "staff_standing" not in (tables := Tables(spark, output)) or (
            column(tables["staff_standing"], "payments") != [payment_count]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    input_dir = make_input(payment=[payment(1)])
    scratch_before = list_scratch_tables(spark)
    old_file = next(Path(make_input(payment=[payment(2)]), "payment.parquet").iterdir())
    os.utime(old_file, (1, 1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            payments.stream_staff_standing,
            spark,
            input_dir,
            output,
            TriggerConfig(interval="1 second"),
        )
        try:
            wait_for_payments(1)
            Path(input_dir, "payment.parquet", "ancient.parquet").hardlink_to(old_file)
            wait_for_payments(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert column(future.result(), "payments") == [2]
    assert list_scratch_tables(spark) == scratch_before
