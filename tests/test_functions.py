"""Test column expressions against hand-computed values. All malformed input is synthetic."""

from datetime import date
from fractions import Fraction

from pyspark.sql.functions import col

from roomtide.functions import clock, numbers, occupancy, text
from roomtide.operators.messages import MESSAGE_FIELDS, parse_messages
from tests.support import INF, NAN, at, create_dataframe, collect_rows


def assert_expression_results(
    spark, expression, data_type: str, cases: list[tuple]
) -> None:
    df = create_dataframe(spark, [(value,) for value, _ in cases], f"x {data_type}")
    results = [result for (result,) in collect_rows(df.select(expression(col("x"))))]
    assert results == [expected for _, expected in cases]


def test_label_is_one_for_any_motion_and_keeps_fault_codes(spark):
    cases = [(28.0, 1), (0.5, 1), (INF, 1), (0.0, 0), (-0.5, 0), (-1.0, -1), (-3.9, -3)]
    cases += [
        (-(2.0**31), -(2**31)),
        (-3e9, None),
        (-INF, None),
        (NAN, None),
        (None, None),
    ]
    assert_expression_results(spark, occupancy.occupancy_label, "DOUBLE", cases)


def test_prediction_is_positive_only_above_threshold(spark):
    cases = [(0.5, 0.0), (0.500001, 1.0), (0.0, 0.0), (NAN, None), (None, None)]
    assert_expression_results(spark, occupancy.prediction_of, "DOUBLE", cases)


def test_parse_number_accepts_decimals_without_units(spark):
    valid = [
        ("1", 1.0),
        ("-.5", -0.5),
        ("+2.", 2.0),
        ("1E3", 1000.0),
        ("-Infinity", -INF),
    ]
    invalid = ["", "72F", "3d", "1 2", "1e", ".", "n/a", "inf", "5\n", "\t5", "٣", None]
    assert_expression_results(
        spark,
        text.parse_number,
        "STRING",
        [*valid, ("NaN", "NaN"), *[(t, None) for t in invalid]],
    )


def test_parse_epoch_requires_one_to_ten_digits(spark):
    invalid = ["", "17092512000", "-1", "+1", "1.0", "1e9", "1\n"]
    assert_expression_results(
        spark,
        text.parse_epoch,
        "STRING",
        [("1709251200", at(0)), *[(t, None) for t in invalid]],
    )


def test_parse_time_rejects_invalid_timestamps_and_defaults_to_utc(spark):
    valid = [
        ("2024-03-01 00:00:00", at(0)),
        ("2024-03-01T00:00:00.25Z", at(0.25)),
        ("2024-03-01T02:00:00+02:00", at(0)),
        ("2024-02-29T23:59:59", at(-1)),
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 00:00",
        "2024",
        "now",
        "",
    ]
    assert_expression_results(
        spark, text.parse_time, "STRING", valid + [(t, None) for t in invalid]
    )


def test_calendar_fields_use_utc(spark):
    assert_expression_results(
        spark, clock.utc_date, "TIMESTAMP", [(at(-1), date(2024, 2, 29))]
    )
    assert_expression_results(
        spark, clock.utc_month, "TIMESTAMP", [(at(-1), date(2024, 2, 1))]
    )
    assert_expression_results(
        spark,
        clock.utc_hour,
        "TIMESTAMP",
        [(at(-1), 23), (at(-60 * 365 * clock.DAY - 1), 23)],
    )
    assert_expression_results(
        spark, clock.utc_weekday, "TIMESTAMP", [(at(0), 5), (at(2 * clock.DAY), 7)]
    )
    iso_cases = [
        (at(-1), "2024-02-29T23:59:59Z"),
        (at(1e-6), "2024-03-01T00:00:00.000001Z"),
    ]
    assert_expression_results(
        spark, clock.iso_text, "TIMESTAMP", [*iso_cases, (None, None)]
    )


def test_sensor_path_requires_room_sensor_name_and_lowercase_extension(spark):
    valid = ["d/313/co2.csv", "/313/co2.csv", "a/b/c/.x.csv"]
    invalid = [
        "313/co2.csv",
        "co2.csv",
        "d//co2.csv",
        "d/313/.csv",
        "d/313/co2.CSV",
        "d/3/co2.csv.bak",
    ]
    assert_expression_results(
        spark,
        text.is_sensor_file,
        "STRING",
        [(path, path in valid) for path in valid + invalid],
    )
    sensor_name_cases = [
        ("d/0313/my_csv_x.csv", "my_csv_x"),
        ("d/0313/a.csv.csv", "a.csv"),
    ]
    assert_expression_results(spark, text.sensor_of_file, "STRING", sensor_name_cases)


def test_parse_messages_handles_malformed_input_without_dropping_rows(spark):
    cases = [
        (
            b" 1 ,2,3,4, 2024-03-01 00:00:00 , 0313 ,7,8",
            (1.0, 2.0, 3.0, 4.0, at(0), "0313"),
        ),
        (b"1,,x,NaN,never,", (1.0, None, None, "NaN", None, "")),
        (b"1,2", (1.0, 2.0, None, None, None, None)),
        (
            b"\xff,2,3,4,,caf\xe9",
            (None, 2.0, 3.0, 4.0, None, "caf\N{REPLACEMENT CHARACTER}"),
        ),
        (b"", (None,) * 6),
        (None, (None,) * 6),
    ]
    messages = create_dataframe(spark, [(value,) for value, _ in cases], "value BINARY")
    assert collect_rows(parse_messages(messages).select(*MESSAGE_FIELDS)) == [
        row for _, row in cases
    ]


def test_fraction_sort_key_orders_values_beyond_double_precision(spark):
    large_int = 10**15
    fractions = [
        (large_int + 1, large_int + 2),
        (large_int - 1, large_int),
        (1, 1),
        (large_int, large_int + 1),
        (0, 7),
        (1, 3),
    ]
    df = create_dataframe(spark, fractions, "a BIGINT, b BIGINT")
    sorted_df = df.orderBy(numbers.fraction_sort_key(df.a, df.b))
    assert collect_rows(sorted_df) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
