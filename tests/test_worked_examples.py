"""Test jobs on small synthetic datasets against hand-computed results for each rule's edge cases."""

import math
from datetime import date
from hashlib import md5

import pytest

from roomtide.functions.clock import DAY, HOUR
from roomtide.schema import ACTIVITY_TOPIC, NO_ACTIVITY_TOPIC, SENSORS
from roomtide.sources.storage import read_record
from tests.support import INF, JOBS, NAN, at, to_multiset, collect_rows, write_tables

BASE_DATE = date(2024, 3, 1)


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper that runs a job and checks its output, optionally on selected columns."""

    def normalize_rows(rows):
        return to_multiset(
            [round(x, 9) if isinstance(x, float) else x for x in row] for row in rows
        )

    def assert_job_output(
        job_name: str, expected: list[tuple], columns: str = "*", **tables
    ):
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path_factory.mktemp("worked"), **tables)
        )
        assert normalize_rows(
            collect_rows(result_df.select(*columns.split()))
        ) == normalize_rows(expected)

    return assert_job_output


def make_snapshot(room="313", second=0, pir=0.0, co2=400.0, light=3.0):
    return pir, co2, 21.0, light, 50.0, at(second), room


def make_reading(sensor, second, value=1.0, room="313"):
    return None if second is None else at(second), value, room, sensor


def score(probability, label, version="v1", room="313", second=0):
    return version, room, at(second), probability, label


def message(offset, second, co2=400, room="313", arrival=0, partition=0):
    event_time = "never" if second is None else at(second).isoformat()
    return partition, offset, at(arrival), f"{co2},21,3,50,{event_time},{room}".encode()


def test_overview_matches_names_exactly_and_counts_empty_room_id(check):
    rows = [
        make_reading("co2", 5),
        make_reading("co2", 9, None, "0313"),
        make_reading("co2", None, room=""),
    ]
    rows += [make_reading("co2", 1, room=None), make_reading("CO2", None)]
    expected = [
        ("co2", 4, 3, 3, 1, at(1), at(9)),
        ("CO2", 1, 1, 1, 1, None, None),
        (None, 5, 4, 3, 2, at(1), at(9)),
    ]
    check("readings_overview", expected, sensor_readings=rows)


def test_null_profile_counts_empty_string_as_missing_but_not_spaces_or_nan(check):
    rows = [
        make_snapshot(""),
        make_snapshot(" "),
        make_snapshot(co2=None),
        make_snapshot(co2=None, light=NAN),
    ]
    expected = [
        ("room", "string", 1, 0.25, 0),
        ("co2_value", "double", 2, 0.5, 0),
        ("light_value", "double", 0, 0.0, 1),
    ]
    check("null_profile", expected, room_snapshots=rows)


def test_summary_statistics_exclude_null_and_non_finite_values_per_column(check):
    values = [(-3.0, 2.0), (NAN, 4.0), (INF, 9.0), (None, NAN)]
    expected = [
        ("pir_value", 1, -3.0, None, -3.0, -3.0),
        ("co2_value", 3, 5.0, math.sqrt(13), 2.0, 9.0),
        ("temp_value", 4, 21.0, 0.0, 21.0, 21.0),
        ("light_value", 0, None, None, None, None),
        ("humidity_value", 4, 50.0, 0.0, 50.0, 50.0),
    ]
    rows = [make_snapshot(pir=pir, co2=co2, light=None) for pir, co2 in values]
    check("summary_statistics", expected, room_snapshots=rows)


def test_pir_distribution_groups_positive_and_negative_zero(check):
    rows = [make_snapshot(pir=pir) for pir in (0.0, -0.0, 0.25, NAN, None)]
    expected = [(0.0, 2, 0.4), (0.25, 1, 0.2), (NAN, 1, 0.2), (None, 1, 0.2)]
    check("pir_value_distribution", expected, room_snapshots=rows)


def test_labels_truncate_pir_toward_zero(check):
    rows = [
        make_snapshot(pir=28.0, co2=900.0),
        make_snapshot("", pir=0.5, co2=500.0, light=NAN),
    ]
    rows += [
        make_snapshot(pir=-0.5, co2=None),
        make_snapshot(pir=-3.0),
        make_snapshot(pir=-1.0),
    ]
    rows += [make_snapshot(pir=pir) for pir in (NAN, None, -3e9)]
    balance = [
        (1, 2, 0.25, 2, True),
        (0, 1, 0.125, 1, True),
        (None, 3, 0.375, 1, False),
    ]
    balance += [(-1, 1, 0.125, 1, False), (-3, 1, 0.125, 1, False)]
    check("class_balance", balance, room_snapshots=rows)
    means = [
        (1, 700.0, 3.0),
        (0, None, 3.0),
        *[(label, 400.0, 3.0) for label in (-1, -3, None)],
    ]
    check(
        "class_feature_means", means, "label mean_co2 mean_light", room_snapshots=rows
    )
    indexes = [(1, 2, 0, False), (-1, 1, 1, False), (-3, 1, 2, False), (0, 1, 3, False)]
    check("label_frequency_index", indexes, room_snapshots=rows)


def test_duplicate_readings_fan_out_during_alignment(check):
    rows = [make_reading("pir", 0, pir) for pir in (2.0, -0.5, -1.0)]
    rows += [make_reading(sensor, 0) for sensor in SENSORS[1:]] + [
        make_reading("co2", 0, None)
    ]
    rows += [
        make_reading("pir", 10),
        make_reading("light", 10),
        make_reading("pir", None),
        make_reading("battery", 0),
    ]
    counts = {
        "long": 12,
        "pir": 5,
        "co2": 2,
        "temperature": 1,
        "light": 2,
        "humidity": 1,
    }
    counts |= {"aligned": 6, "usable": 2, "occupied": 1}
    check("stage_row_counts", list(counts.items()), sensor_readings=rows)
    check(
        "alignment_loss_by_room",
        [("313", 2, 1, 1, 1, 0, 1, 6, 6)],
        sensor_readings=rows,
    )


def test_stable_split_assigns_bucket_799_to_train_and_800_to_test(check):
    def compute_bucket(second: int) -> int:
        return int(md5(f"Bü|{1709251200 + second}".encode()).hexdigest()[:8], 16) % 1000

    seconds = [
        next(s for s in range(10**5) if compute_bucket(s) == bucket)
        for bucket in (799, 800)
    ]
    expected = [(at(seconds[0]), 799, "train"), (at(seconds[1]), 800, "test")]
    rows = [make_snapshot("Bü", second) for second in seconds]
    check("stable_key_split", expected, "time bucket split", room_snapshots=rows)


def test_train_split_includes_rank_of_exactly_80_percent(check):
    rows = [
        make_snapshot(room, second, pir=second % 2.0)
        for second, room in enumerate("aabbba")
    ]
    expected = [
        ("train", 5, 2, at(0), at(4), 2, 1, 3),
        ("test", 1, 1, at(5), at(5), 1, 0, 0),
    ]
    check("split_coverage", expected, room_snapshots=rows)


def test_room_encoding_breaks_ties_lexicographically_and_drops_last_category(
    spark, check, tmp_path
):
    rows = [
        make_snapshot("313"),
        make_snapshot("1105", light=0.0),
        *[make_snapshot("9", co2=NAN)] * 2,
    ]
    rows += [make_snapshot("")] * 3
    indexes = [("9", 2, 0), ("1105", 1, 1), ("313", 1, 2)]
    check("room_frequency_index", indexes, room_snapshots=rows)
    slots = [("9", 2, 0), ("9", 2, 0), ("1105", 2, 1), ("313", 2, None)]
    check("room_one_hot", slots, "room vector_size hot_slot", room_snapshots=rows)

    vectors = {
        "313": {0: 400, 1: 21, 2: 3, 3: 50},
        "1105": {0: 400, 1: 21, 3: 50, 5: 1},
    }
    entries = [
        (room, at(0), 6, *entry) for room in vectors for entry in vectors[room].items()
    ]
    data_dir = write_tables(tmp_path, room_snapshots=rows)
    assert to_multiset(
        JOBS["assemble_features"](spark, data_dir, f"{tmp_path}/out")
    ) == to_multiset(entries)
    assert read_record(spark, f"{tmp_path}/out/features.json") == {
        "kept": 2,
        "skipped": 5,
    }


def test_roc_curve_groups_tied_scores_into_one_point(check):
    rows = [
        score(0.9, 1),
        score(0.5, 1),
        score(0.5, 0),
        score(0.1, 0),
        score(0.2, 0, "v2"),
    ]
    rows += [score(NAN, 1), score(1.5, 1), score(0.7, -3)]
    expected = [
        ("v1", 0.9, 1, 0, 0.5, 0.0, 1.0),
        ("v1", 0.5, 2, 1, 1.0, 0.5, 2 / 3),
        ("v1", 0.1, 2, 2, 1.0, 1.0, 0.5),
        ("v2", 0.2, 0, 1, None, 1.0, 0.0),
    ]
    check("roc_curve", expected, score_log=rows)


def test_probability_of_exactly_half_predicts_no_activity(check):
    rows = [score(0.5, 1), score(0.51, 1), score(0.5, 0, room="0313"), score(NAN, 0)]
    confusion = [
        ("v1", "313", 1, 0, 1, 0, 0.5, 1.0, 0.5, 2 / 3),
        ("v1", "0313", 0, 0, 0, 1, 1.0, None, None, None),
        ("v1", None, 1, 0, 1, 1, 2 / 3, 1.0, 0.5, 2 / 3),
    ]
    check("confusion_by_room", confusion, score_log=rows)
    routed = [(NO_ACTIVITY_TOPIC, "v1", room, at(0), 0.0) for room in ("313", "0313")]
    routed += [(ACTIVITY_TOPIC, "v1", "313", at(0), 1.0)]
    check("stream_route_predictions", routed, score_log=rows)


def test_f1_tie_selects_higher_threshold(check):
    rows = [
        score(0.9, 1),
        score(0.6, 0),
        score(0.5, 0),
        score(0.2, 1),
        score(0.9, 0, room="idle"),
    ]
    check("best_threshold", [("v1", "313", 0.9, 1, 0, 1, 2 / 3)], score_log=rows)


def test_calibration_bins_include_lower_bound(check):
    rows = [score(0.3, 1), score(0.3, 0), score(0.29, 0), score(0.7, 1), score(1.0, 1)]
    expected = [
        ("v1", 2, 1, 0.29, 0.0, 0.0841),
        ("v1", 3, 2, 0.3, 0.5, 0.29),
        ("v1", 7, 1, 0.7, 1.0, 0.09),
        ("v1", 9, 1, 1.0, 1.0, 0.0),
    ]
    check("probability_calibration", expected, score_log=rows)


def test_model_comparison_uses_max_score_and_label_per_version(check):
    rows = [
        score(0.2, 1),
        score(0.8, 0),
        score(0.5, 1, "V2"),
        score(0.9, 1, "v3", room="other"),
    ]
    rows += [score(0.1, 1, second=1), score(0.2, 0, "V2", second=1)]
    check("compare_model_versions", [("V2", "v1", 2, 1, 1, 1, 0.2)], score_log=rows)


def test_feature_drift_assigns_boundary_value_to_lower_bin(check):
    """Each bin has one training value. Live value 1 falls in bin 0; 1.5 and 2 fall in bin 1."""
    training_rows = [make_snapshot(co2=float(co2)) for co2 in range(1, 11)]
    live_messages = [
        (0, offset, at(0), payload)
        for offset, payload in enumerate([b"1", b"1.5", b"2", b"NaN"])
    ]
    psi = sum((n / 13 - 0.1) * math.log(n / 1.3) for n in [2, 3, *[1] * 8])
    expected = [("co2_value", BASE_DATE, 3, psi)]
    check(
        "feature_drift",
        expected,
        room_snapshots=training_rows,
        office_messages=live_messages,
    )


def test_minute_and_hour_lateness_bands_include_upper_bound(check):
    seconds = [0, 0, -60, -61, -HOUR, None, -HOUR - 1]
    rows = [
        message(offset, second, arrival=0.5) for offset, second in enumerate(seconds)
    ]
    expected = [(0, "in_order", 2, 0.5), (0, "minute", 1, 60.5), (0, "hour", 2, 3600.5)]
    expected += [
        (0, "no_time", 1, None),
        (0, "later", 1, 3601.5),
        (1, "in_order", 1, 86400.0),
    ]
    check(
        "message_lateness",
        expected,
        office_messages=[*rows, message(9, -DAY, partition=1)],
    )


def test_gateway_bias_matches_readings_at_most_ten_seconds_older(check):
    samples = [(-1, 0), (0, 397), (10, 401), (10, 402), (10, 409), (10.5, 0)]
    live_messages = [
        (0, offset, at(0), f"{co2},,,,{at(s)},313".encode())
        for offset, (s, co2) in enumerate(samples)
    ]
    archived_readings = [
        make_reading("co2", 0, 300.0),
        make_reading("co2", 0, 400.0),
        make_reading("co2", 5, NAN),
    ]
    expected = [("313", "co2", date(2024, 2, 1), 1, 0, None, None)]
    expected += [("313", "co2", BASE_DATE, 5, 4, 1.0, 2.0)]
    check(
        "gateway_bias",
        expected,
        office_messages=live_messages,
        sensor_readings=archived_readings,
    )


def test_sampling_cadence_breaks_mode_ties_by_shortest_interval(check):
    rows = [make_reading("co2", second, None) for second in (0, 0, 7, 14, 17, 20, 25)]
    rows += [
        make_reading("battery", 0),
        make_reading("battery", 40 * DAY),
        make_reading("pir", 0),
    ]
    expected = [("313", "co2", 5, 3, 0.4, 5, 2, 2)]
    expected += [("313", "battery", 1, 40 * DAY, 1.0, None, None, None)]
    check("sampling_cadence", expected, sensor_readings=rows)


def test_single_spike_is_outlier_among_38_readings_but_not_37(check):
    """A single spike among n readings has an absolute z-score of (n - 1) / sqrt(n)."""
    reading_counts = {"co2": 38, "light": 37, "pir": 38}
    rows = [
        make_reading(s, n, 5.0 if n else -9.0)
        for s in reading_counts
        for n in range(reading_counts[s])
    ]
    expected = [("313", "co2", at(0), -9.0, -37 / math.sqrt(38))]
    check("reading_outliers", expected, sensor_readings=rows * 2)


def test_series_coverage_reports_first_matching_status(check):
    rows = [
        make_reading("pir", 1),
        make_reading("pir", 2, NAN),
        make_reading("co2", None),
        make_reading("CO2", 3),
    ]
    expected = [("313", "pir", 2, 1, at(1), "ok"), ("313", "co2", 1, 0, None, "silent")]
    expected += [("313", sensor, 0, 0, None, "silent") for sensor in SENSORS[2:]]
    expected += [("313", "CO2", 1, 1, at(3), "other_sensor")]
    expected += [("", "CO2", 1, 0, None, "unlisted_room")]
    rows.append(make_reading("CO2", 3, None, ""))
    check(
        "series_coverage", expected, sensor_readings=rows, rooms=[("313", "north", 3)]
    )


def test_minute_bucket_includes_second_59_and_excludes_second_60(check):
    rows = [
        make_reading("co2", 0, 1.0),
        make_reading("co2", 0, 4.0),
        make_reading("co2", 59, 2.0),
    ]
    rows += [
        make_reading("pir", 30, -3.0),
        make_reading("co2", 60, 7.0),
        make_reading("light", 120, NAN),
    ]
    expected = [("313", at(0), 3, 2, -3.0, 3.0), ("313", at(60), 1, 1, None, 7.0)]
    expected = [(*row, None, None, None) for row in expected]
    check("align_sensors_by_minute", expected, sensor_readings=rows)


def test_weekly_profile_starts_on_monday_in_utc(check):
    """The base timestamp, at(0), is Friday 00:00 UTC."""
    rows = [make_reading("pir", 0, 2.0), make_reading("pir", 7 * DAY + 3599, -3.0)]
    rows += [make_reading("co2", 3 * DAY - 1, 5.0), make_reading("co2", 3 * DAY, 6.0)]
    expected = [
        (5, 0, 2, 2, 0.5, None),
        (7, 23, 1, 0, None, 5.0),
        (1, 0, 1, 0, None, 6.0),
    ]
    columns = "day_of_week hour_of_day day_count pir_readings occupied_share co2_mean"
    check("weekly_room_profile", expected, columns, sensor_readings=rows)


def test_room_minutes_roll_up_by_floor_and_peak_ties_select_earliest_minute(check):
    rooms = [("a", "north", 1), ("b", "north", None), ("c", "south", 1)]
    motion = [
        ("a", 0, 0),
        ("a", 60, 1),
        ("a", 70, 5),
        ("b", 60, 0),
        ("b", 120, 1),
        ("x", 0, 1),
    ]
    motion += [("c", 300, -3), ("c", 600, 0)]
    rows = [
        make_reading("pir", second, float(value), room)
        for room, second, value in motion
    ]
    utilisation = [("floor", "north", floor, 1, 2, 1, 0.5) for floor in (1, None)]
    utilisation += [
        ("floor", "south", 1, 1, 2, 0, 0.0),
        ("building", "south", None, 1, 2, 0, 0.0),
    ]
    utilisation += [
        ("building", "north", None, 2, 4, 2, 0.5),
        ("all", None, None, 3, 6, 2, 1 / 3),
    ]
    check("floor_utilisation", utilisation, sensor_readings=rows, rooms=rooms)
    peaks = [("north", BASE_DATE, at(60), 1, 2), ("south", BASE_DATE, at(300), 0, 1)]
    check("peak_concurrent_occupancy", peaks, sensor_readings=rows, rooms=rooms)


def test_co2_lag_is_measured_in_clock_minutes_up_to_fifteen(check):
    rows = [make_reading("pir", -60, 0.0), make_reading("pir", 0, 1.0)]
    co2_levels = [(840, 400.0), (845, 999.0), (900, 500.0)]
    rows += [make_reading("co2", second, value) for second, value in co2_levels]
    check(
        "co2_lag_after_motion",
        [("313", 14, 1, None), ("313", 15, 2, 1.0)],
        sensor_readings=rows,
    )


def test_climate_zones_connect_rooms_transitively(check):
    """Deltas in a, b and c have equal variance. Only a-b and b-c meet the correlation threshold."""
    deltas_by_room = {
        "a": [-2, -1, 0, 2, 1],
        "b": [-2, -1, 0, 1, 2],
        "c": [-2, -1, 1, 0, 2],
        "flat": [1, 1, 1, 1, 1],
        "short": [-2, -1, 0, 1],
    }
    rows = [
        make_reading("temperature", 60 * minute, 20.0 + sum(deltas[:minute]), room)
        for room, deltas in deltas_by_room.items()
        for minute in range(len(deltas) + 1)
    ]
    pairs = [("a", "b", 5, 0.9), ("b", "c", 5, 0.9), ("a", "c", 5, 0.7)]
    pairs += [(room, "flat", 5, None) for room in "abc"]
    check("correlated_room_pairs", pairs, sensor_readings=rows)
    zones = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]
    zones += [("flat", "flat", 1, 0), ("short", "short", 1, 0)]
    check("climate_zones", zones, sensor_readings=rows)


def test_deduplication_keeps_first_message_even_if_incomplete(check):
    rows = [
        message(7, 0, "NaN", partition=1),
        message(1, 0, partition=2),
        message(2, 0, arrival=1),
    ]
    rows += [
        (1, 8, at(0), b"5,21,3,50,2024-03-01T02:00:00+02:00, 313"),
        message(3, None),
    ]
    expected = [("313", at(0), 1, 7, NAN, 21.0, 3.0, 50.0)]
    check("stream_drop_resent_messages", expected, office_messages=rows)


def test_window_end_and_stale_air_threshold_are_exclusive(check):
    rows = [
        message(1, 299, co2=700),
        message(2, 300, co2=702),
        message(3, 300, co2="NaN"),
    ]
    expected = [
        (at(-300), 1, 700.0, False),
        (at(0), 2, 701.0, False),
        (at(300), 1, 702.0, True),
    ]
    columns = "window_start messages co2_mean stale_air"
    check("stream_room_window_means", expected, columns, office_messages=rows)


def test_latest_room_state_orders_by_event_time_then_arrival_time(check):
    rows = [
        message(9, 5, co2=1),
        message(1, 5, co2=2, arrival=1),
        message(2, 4, co2=3, arrival=9),
    ]
    expected = [("313", at(5), 2.0, 21.0, 3.0, 50.0, 3)]
    check(
        "stream_latest_room_state",
        expected,
        office_messages=[*rows, message(3, 6, co2="")],
    )


def test_stream_alignment_requires_finite_values_from_all_five_sensors(check):
    rows = [
        make_reading(sensor, second) for sensor in SENSORS[1:] for second in (0, 10)
    ]
    rows += [
        make_reading("pir", 0, -3.0),
        make_reading("pir", 0, -1.0),
        make_reading("pir", 10, NAN),
    ]
    check(
        "stream_align_sensors",
        [(-1.0, 1.0, 1.0, 1.0, 1.0, at(0), "313")],
        sensor_readings=rows,
    )


def test_imputation_uses_room_lower_median_with_global_fallback(check):
    snapshots = [make_snapshot(co2=co2) for co2 in (1.0, 2.0, NAN)] + [
        make_snapshot("x", co2=9.0)
    ] * 3
    rows = [
        message(1, None, co2=""),
        message(2, 0, "NaN", "new"),
        message(3, 0, co2=9999),
    ]
    rows += [message(4, 0, room=""), (0, 5, at(0), b",,,,,313")]
    expected = [(1, 1.0, 1, 0), (2, 9.0, 0, 1), (3, 9999.0, 0, 0)]
    columns = "msg_offset co2_value room_fills overall_fills"
    check(
        "stream_repair_messages",
        expected,
        columns,
        office_messages=rows,
        room_snapshots=snapshots,
    )
