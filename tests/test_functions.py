from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tablekeep.functions import text, times, values
from tablekeep.sources.literals import literal_rows
from tests.inputs import at


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(func, data_type: str, inputs: list) -> list:
        df = literal_rows(spark, [(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(func(col("x"))).collect()]

    return evaluate


def test_is_blank_matches_only_empty_or_all_space_strings(apply):
    cases = {
        "": True,
        "  ": True,
        "\t": False,
        "\N{NO-BREAK SPACE}": False,
        " a ": False,
        None: None,
    }
    assert apply(text.is_blank, "string", list(cases)) == list(cases.values())


def test_count_ignoring_case_does_not_trim_whitespace(apply):
    arrays = [["Drama", "DRAMA", None], [" drama"], [], None]
    assert apply(
        lambda entries: text.count_ignoring_case(entries, "dRama"),
        "array<string>",
        arrays,
    ) == [2, 0, 0, 0]


def test_unknown_codes_map_to_null(apply):
    assert apply(
        lambda code: text.map_value(code, {"a": 1, "b": 2}), "string", ["b", "B", None]
    ) == [2, None, None]


def test_validate_enum_raises_on_unknown_value(apply):
    assert apply(
        lambda value: text.validate_enum(value, ["G", "R"]), "string", ["R", None]
    ) == ["R", None]
    with pytest.raises(PySparkException, match="found: r"):
        apply(lambda value: text.validate_enum(value, ["G", "R"]), "string", ["r"])


def test_size_label_switches_to_next_unit_at_10240(apply):
    cases = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_751: "10 kB",
        10_752: "11 kB",
        10_239 * 1024 + 511: "10239 kB",
        10_239 * 1024 + 512: "10 MB",
        20 * 1024**3: "20 GB",
        20_000 * 1024**4: "20000 TB",
    }
    assert apply(text.size_label, "bigint", list(cases)) == list(cases.values())


def test_days_have_24_hours_across_dst_transition(apply):
    start = at("2017-03-11 02:30")
    assert apply(lambda ts: times.add_days(ts, lit(1)), "timestamp_ntz", [start]) == [
        at("2017-03-12 02:30")
    ]
    ends = [at("2017-03-13 02:30:00.999999")]
    assert apply(
        lambda end: times.seconds_between(times.instant(start), end),
        "timestamp_ntz",
        ends,
    ) == [172_800]


def test_days_between_ceil_rounds_up_partial_days(apply):
    ends = [
        at("2017-01-01 00:00:00.000001"),
        at("2017-01-02"),
        at("2017-01-02 00:00:00.000001"),
    ]
    assert apply(
        lambda end: times.days_between_ceil(times.instant(date(2017, 1, 1)), end),
        "timestamp_ntz",
        ends,
    ) == [1, 1, 2]


def test_in_year_uses_half_open_interval(apply):
    timestamps = [
        at("2016-12-31 23:59:59.999999"),
        at("2017-01-01"),
        at("2017-12-31 23:59:59.999999"),
        at("2018-01-01"),
    ]
    assert apply(lambda ts: times.in_year(ts, 2017), "timestamp_ntz", timestamps) == [
        False,
        True,
        True,
        False,
    ]


def test_null_sorts_as_the_largest_value(spark):
    df = literal_rows(spark, [(2,), (None,), (1,)], "x int")
    assert [row.x for row in df.orderBy(values.ascending("x")).collect()] == [
        1,
        2,
        None,
    ]
    assert [row.x for row in df.orderBy(values.descending("x")).collect()] == [
        None,
        2,
        1,
    ]


def test_first_matching_condition_returns_condition_name(apply):
    def classify_size(number):
        return values.first_matching_condition({"huge": number > 10, "big": number > 5})

    assert apply(classify_size, "int", [20, 7, 1, None]) == ["huge", "big", None, None]
