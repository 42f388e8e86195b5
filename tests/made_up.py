"""Generate the six standard tables for a small office. All rows, even corrupt ones, are synthetic.

The data covers sixteen minutes around midnight on five nights. Occupancy raises light and CO2
levels, which gives models a signal to learn. A range of data quality issues is also injected.
"""

from collections import defaultdict
from datetime import timedelta, timezone
from random import Random

from roomtide.functions.clock import DAY
from roomtide.schema import SENSORS
from tests.support import INF, NAN, at

# The last two names sort differently by code point than by UTF-16 code unit.
ROOMS = ["313", "0313", "313a", "313A", "print room", "Büro ～", "Büro 😀"]
NIGHT_OFFSETS = [0, 1, 2, 33, 64]
LATE_ROOM = "annex"
EDGE_CASE_VALUES = [None, NAN, INF, -INF, -0.0, -0.5, -1.0, -3.0, 0.25, 9999.0]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",",
    "time,value",
    "1709251200",
    "1709251200,",
    " 1709251205 , 41.5 ",
    "1709251210,ERR",
    "1709251215,NaN",
    "1709251220,72F",
    "1709251225,-Infinity",
    "1709251230,1e2,extra",
    "17092512000,1",
    "-5,1",
    "1709251235,1\r1709251240,2",
    "\x001709251245,1",
    "\N{BYTE ORDER MARK}1709251250,1",
    '"1709251200",1',
    "#" + "x," * 6000,
]
MALFORMED_MESSAGES = [
    None,
    "",
    "  ",
    "co2,temp,light,humidity,time,room",
    "400;21;3;50;2024-03-01 00:00:00;313",
    "400,21,3",
    "400,21,3,50,2024-03-01 00:00:00",
    "400,21,3,50,2024-03-01 00:00:00, ",
    " 400 , 21 , 3 , 50 , 2024-03-01 00:00:01 , 313 ,seventh",
    "n/a,21,3,50,2024-03-01 00:00:02,313",
    "NaN,,3,Infinity,2024-03-01 00:00:03,313",
    "400,21,3,50,2024-02-30 00:00:00,313",
    "400,21,3,50,2024-03-01T00:00:09.75Z,313",
    "400,21,3,50,2024-03-01 00:00:04,nowhere",
]


def office(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    wide_rows = [
        row for night in NIGHT_OFFSETS for row in _generate_night_rows(rng, night)
    ]
    readings = _readings(rng, wide_rows)
    return {
        "sensor_lines": _generate_sensor_lines(rng, readings),
        "sensor_readings": [row for row in readings if rng.random() < 0.97],
        "room_snapshots": _generate_snapshots(rng, wide_rows[::6]),
        "office_messages": _messages(rng, wide_rows[::7]),
        "score_log": _generate_scores(rng, wide_rows[::12]),
        "rooms": [
            *[
                (room, "north", 1 + room_index % 2)
                for room_index, room in enumerate(ROOMS[:4])
            ],
            (ROOMS[4], "north", None),
            (ROOMS[5], "south", 1),
            ("never logged", "south", 2),
        ],
    }


def _generate_night_rows(rng: Random, night: int) -> list[tuple]:
    """Generate one wide row per room every five seconds. The first three rooms share heating."""
    seconds = range(night * DAY - 480, night * DAY + 480, 5)
    heating_deltas = [rng.gauss(0, 0.05) for _ in seconds]
    rows = []
    for room_index, room in enumerate(ROOMS):
        occupied, co2, temperature = False, 420.0, 21.0
        for second, heating_delta in zip(seconds, heating_deltas):
            occupied ^= rng.random() < (0.04 if occupied else 0.02)
            co2 += ((900 if occupied else 400) - co2) * 0.05 + rng.gauss(0, 2)
            temperature += heating_delta if room_index < 3 else rng.gauss(0, 0.05)
            light_on = occupied != (rng.random() < 0.05)
            light = rng.randint(99, 400) if light_on else rng.randint(0, 3)
            sensor_stuck = room_index == 4 and night != 1
            values = (
                rng.randint(1, 30) if occupied else 0,
                round(co2),
                round(temperature + rng.gauss(0, 0.01), 2),
                100 if sensor_stuck and night == 2 else light,
                50 if sensor_stuck else round(rng.gauss(50, 2), 1),
            )
            rows.append((*map(float, values), at(second), room))
    return rows


def _replace_field(row: tuple, position: int, value) -> tuple:
    return (*row[:position], value, *row[position + 1 :])


def _inject_faults(
    rng: Random, rows: list[tuple], faults: dict[int, list]
) -> list[tuple]:
    """Return ``rows`` with a few duplicated, a few duplicated with a fault, and a few corrupted."""
    result = []
    for row in rows:
        position = rng.choice(list(faults))
        faulty_row = _replace_field(row, position, rng.choice(faults[position]))
        (output_rows,) = rng.choices(
            [[row], [row, row], [row, faulty_row], [faulty_row]], [94, 2, 2, 2]
        )
        result.extend(output_rows)
    return result


def _readings(rng: Random, wide_rows: list[tuple]) -> list[tuple]:
    rows = []
    for *values, time, room in wide_rows:
        for sensor, value in zip(SENSORS, values):
            has_clock_offset = (room, sensor) == ("313a", "light") and time > at(
                DAY / 2
            )
            in_outage = room == "313A" and 100 < time.timestamp() % DAY < 230
            if not in_outage and (sensor != "pir" or time.second % 10 == 0):
                rows.append(
                    (
                        time + timedelta(seconds=2 * has_clock_offset),
                        value,
                        room,
                        sensor,
                    )
                )
    faults = {
        0: [None, at(-55 * 365 * DAY)],
        1: EDGE_CASE_VALUES,
        2: [None, ""],
        3: ["CO2", "battery"],
    }
    blank_room_rows = [(at(0), 1.0, "", sensor) for sensor in SENSORS]
    duplicate_key_rows = [
        (at(30), value, "313", sensor) for sensor in SENSORS for value in (2.0, None)
    ]
    return _inject_faults(rng, rows, faults) + 3 * blank_room_rows + duplicate_key_rows


def _generate_sensor_lines(rng: Random, readings: list[tuple]) -> list[tuple]:
    files = defaultdict(list)
    for time, value, room, sensor in readings:
        if room and time and time < at(DAY / 2):
            line = f"{time.timestamp():.0f},{value}"
            files[f"drop-1/{room}/{sensor}.csv"].append(line)
            if rng.random() < 0.02:
                files[f"drop-2/{room}/{sensor}.csv"].append(line.replace(".0", ".5"))
    for file_name in (
        "co2.csv",
        "aux_csv_1.csv",
        "co2.csv.bak",
        "co2.CSV",
        "notes.txt",
        ".csv",
    ):
        files[f"drop-1/313/{file_name}"].extend(MALFORMED_LINES)
    return [
        (path, line_no, line)
        for path in files
        for line_no, line in enumerate(files[path], start=1)
    ]


def _generate_snapshots(rng: Random, wide_rows: list[tuple]) -> list[tuple]:
    rows = _inject_faults(
        rng, wide_rows, {**dict.fromkeys(range(5), EDGE_CASE_VALUES), 6: [""]}
    )
    late_room_rows = [_replace_field(row, 6, LATE_ROOM) for row in wide_rows[-8:]]
    special_char_rooms = [
        "a,b",
        'the "lab"',
        "two\nlines",
        " padded ",
        "back\\slash",
        "～",
        "😀",
    ]
    special_char_rows = [
        _replace_field(wide_rows[0], 6, room) for room in special_char_rooms
    ]
    pir_edge_case_rows = [
        _replace_field(wide_rows[1], 0, pir) for pir in (*EDGE_CASE_VALUES, -3e9)
    ]
    return rows + late_room_rows + special_char_rows + pir_edge_case_rows


def _messages(rng: Random, wide_rows: list[tuple]) -> list[tuple]:
    messages = [(at(5), text) for text in MALFORMED_MESSAGES]
    for _, *features, time, room in _inject_faults(rng, wide_rows, {1: [701.0, NAN]}):
        timestamp_variants = [
            f"{time:%Y-%m-%dT%H:%M:%SZ}",
            f"{time:%Y-%m-%d %H:%M:%S}",
            time.astimezone(timezone(timedelta(hours=2))).isoformat(),
        ]
        (delay,) = rng.choices([0.25, -3, 45, 400, 3 * DAY], [90, 2, 3, 3, 2])
        text = ",".join([*map(str, features), rng.choice(timestamp_variants), room])
        messages.append((time + timedelta(seconds=delay), text))
    return [
        (rng.choice([0, 0, 1, 2]), 2**33 + 3 * offset, time, text and text.encode())
        for offset, (time, text) in enumerate(
            sorted(messages, key=lambda message: message[0])
        )
    ]


def _generate_scores(rng: Random, wide_rows: list[tuple]) -> list[tuple]:
    rows = []
    for pir, *_, time, room in wide_rows:
        label = int(pir > 0)
        for version, digits in (("v1", 1), ("v2", 6), ("V2", 2)):
            probability = round(rng.betavariate(1 + 3 * label, 4 - 3 * label), digits)
            if rng.random() < 0.9:
                rows.append((version, room, time, probability, label))
    single_class_rows = [
        ("v0", "313", at(night * DAY), 0.1, 0) for night in NIGHT_OFFSETS
    ]
    faults = {3: [None, NAN, 0.5, 0.0, 1.0, 1.5, -0.1], 4: [None, -3, 0, 1]}
    return _inject_faults(rng, rows, faults) + single_class_rows
