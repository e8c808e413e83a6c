import pytest

from tablekeep.cli import build_parser, main
from tablekeep.jobs import all_jobs
from tablekeep.streaming.arrivals import TriggerConfig
from tests.comparison import tuples
from tests.helpers import read_published_tables
from tests.inputs import at


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in all_jobs().values())


def test_report_accepts_parameters_as_cli_options(spark, awkward, output):
    main(
        [
            "report_titles_in_category",
            awkward,
            "--category",
            "travel",
            "--years",
            "[2018, 2018]",
            "--save",
            output,
        ]
    )
    assert tuples(spark.read.parquet(output)) == [("twin",)]


def test_write_job_persists_changes_and_prints_result(spark, awkward, output, capsys):
    main(
        [
            "load_inventory",
            awkward,
            "--output-dir",
            output,
            "--run-time",
            "2030-01-02T03:04",
        ]
    )
    assert "2030-01-02 03:04:00" in capsys.readouterr().out
    assert read_published_tables(spark, output)["inventory"][-1] == (
        10,
        6,
        1,
        at("2030-01-02 03:04"),
    )


def test_structured_option_is_parsed_from_json():
    args = [
        "stream_payment_load",
        "in",
        "--output-dir",
        "out",
        "--pace",
        '{"interval": "1 minute"}',
    ]
    assert build_parser().parse_args(args).pace == TriggerConfig(interval="1 minute")


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["load_films", "in"])
    assert "--output-dir" in capsys.readouterr().err
