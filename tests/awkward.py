"""A small synthetic dataset that covers edge cases for every rule.

Positions are sampled from a coarse grid to produce distance ties, and reporting gaps fall on or near each
threshold. One hot MMSI sends a third of the reports, and some traffic is at the pole and on the antimeridian.
"""

import random
from datetime import datetime
from pathlib import Path

from tests.fleet import (
    ALDER,
    CENTER,
    SECONDS_PER_DAY,
    timestamp_at,
    to_csv_lines,
    make_message,
    place,
    make_report,
    make_track,
    write_tables,
)

SHARED_MMSI = 300_000_000

_REPORT_GAPS_SECONDS = (0, 0, 1, 10, 29, 30, 30, 31, 45, 59, 60, 60, 60, 61, 120, 121)
_SILENCE_GAPS_SECONDS = (599, 600, 601, 1799, 1800, 1801)
_DELAYS_SECONDS = (
    0,
    1,
    2,
    3,
    5,
    8,
    20,
    90.5,
    300,
    599.999,
    600,
    600.000001,
    2 * SECONDS_PER_DAY,
    -0.5,
)
_FIELD_VALUES = {
    "sog": (1, 1.0, 4.9, 5, 5, 12.5, 12.5, 12.5, 30, 55, 55.1, 0.9),
    "cog": (0, 0, 45, 90, 170, 180, 225.5, 359.9, 360, -1, None),
    "vessel_name": (
        None,
        "",
        "  ",
        "ALDER",
        " ALDER ",
        "alder",
        "ØRN, JR",
        "Ａ",
        "\U0001f6a2",
    ),
    "ship_type": (
        None,
        "",
        "Undefined",
        " UNDEFINED ",
        "Tug",
        " tug",
        "Cargo",
        "Fishing",
    ),
    "mobile_type": ("Class A", "Class A", "Class B", None),
    "length_m": (None, 0, 20, 20, 185.2),
    "width_m": (None, -1, 6, 30),
    "nav_status": (
        *["Under way using engine"] * 9,
        None,
        "Undefined",
        "Not Defined",
        "At ANCHOR",
    ),
}
# Deliberately corrupted synthetic values for the tests.
_INVALID_FIELD_VALUES = {
    "report_time": (
        None,
        "",
        "2021-12-25 00:00:00",
        "31/11/2021 00:00:00",
        "01/01/0001 00:00:00",
        "31/12/9999 23:59:59",
        "01/01/2022 00:00:00",
        "01/12/2021 00:00:00",
        "31/12/2021 23:59:59",
    ),
    "mmsi": (
        None,
        "Unknown",
        "99999999",
        "1000000000",
        f"{ALDER}.0",
        f" {ALDER} ",
        "9" * 30,
    ),
    "latitude": (None, "91", "NaN", "55,2", "1e999", "0"),
    "longitude": (None, "181", "-Infinity", "14.2f", "-0.0"),
    "sog": (None, "", "102.3", "NaN", "12 kn"),
    "length_m": ("1e300", "long"),
}
_TRACK_ORIGINS = (
    *[CENTER] * 7,
    (56.057, 14.245),
    (56.057, 14.245),
    (-16, 180),
    (-16, 180),
    (89.998, 0),
    (89.998, 170),
)


def write_edge_case_tables(folder: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    events = [
        event
        for i, origin in enumerate(_TRACK_ORIGINS)
        for event in _generate_track(rng, ALDER + i, origin)
    ]
    events += [
        event
        for i in range(6)
        for event in _generate_track(
            rng, SHARED_MMSI, (CENTER[0] + i // 2 / 10, CENTER[1])
        )
    ]
    events += rng.choices(events, k=150) + [events[20]] * 25
    rng.shuffle(events)
    archive = [report for _, report in events if rng.random() < 0.85]
    archive += _make_towing_reports(
        ALDER + 50, minutes=20, north_nm=-9
    ) + _make_towing_reports(ALDER + 60, minutes=19, north_nm=-20)
    archive += _make_ferry_reports(ALDER + 70)
    return write_tables(
        folder,
        ais_reports=[*archive, {}],
        ais_feed=_generate_feed(rng, events),
        ais_file_lines=_make_file_lines(archive),
        encounter_reviews=_generate_reviews(rng),
        harbors=[
            (7, "Twin West", 55.223, 14.243, 0.08),
            (3, "Twin East", 55.223, 14.243, 0.08),
            (9, "Roadstead", 55.42, 14.245, 1.0),
            (4, "Date Line", -16.0, -179.999, 2.0),
        ],
        study_runs=[
            _make_run_row(1, CENTER, 50.0, 60, 0.25),
            _make_run_row(2, (-16.0, 179.9), 20.0, 200, 1.5),
            _make_run_row(3, (89.9, -60.0), 30.0, 30, 0.2),
            _make_run_row(4, (-48.0, -120.0), 50.0, 60, 0.25),
        ],
    )


def _generate_track(
    rng: random.Random, mmsi: int, origin: tuple[float, float]
) -> list[tuple[int, dict]]:
    """Generate a random track as (actual send time in seconds, report) pairs."""
    second = -7000 + 30 * rng.randrange(10)
    events = []
    stop_start_index = rng.randrange(90)
    for i in range(110):
        second += rng.choice(
            _SILENCE_GAPS_SECONDS if rng.random() < 0.05 else _REPORT_GAPS_SECONDS
        )
        lat_jump = -0.3 if rng.random() < 0.03 else 0
        lat = min(origin[0] + 0.001 * rng.randint(-2, 2) + lat_jump, 90)
        lon = (origin[1] + 0.002 * rng.randint(-3, 3) + 180) % 360 - 180
        fields = {name: rng.choice(values) for name, values in _FIELD_VALUES.items()}
        if stop_start_index <= i < stop_start_index + 15:
            fields["sog"] = rng.choice((0, 0.9))
        if rng.random() < 0.06:
            name = rng.choice(list(_INVALID_FIELD_VALUES))
            fields[name] = rng.choice(_INVALID_FIELD_VALUES[name])
        events.append((second, make_report(mmsi, second, (lat, lon), **fields)))
    return events


def _make_towing_reports(tug_mmsi: int, minutes: int, north_nm: float) -> list[dict]:
    seconds = range(-600, -600 + 60 * minutes, 60)
    return make_track(tug_mmsi, seconds, place(north_nm), sog=4) + make_track(
        tug_mmsi + 1, seconds, place(north_nm - 0.04), sog=4
    )


def _make_ferry_reports(mmsi: int) -> list[dict]:
    """Build reports for round trips between two harbors, with a reporting gap on the last passage."""
    waypoints = [
        (55.223, 0),
        (55.223, 0),
        (55.225, 12),
        (55.42, 0),
        (55.42, 0),
        (55.226, 12),
    ] * 2
    seconds = [*range(-7000, 900, 900), 2001, 2601, 3600]
    return [
        make_report(mmsi, second, (lat, 14.243), sog=sog)
        for second, (lat, sog) in zip(seconds, waypoints, strict=True)
    ]


def _generate_feed(rng: random.Random, events: list[tuple[int, dict]]) -> list[dict]:
    msg_ids = rng.sample(range(-100, 10 * len(events)), len(events) * 3 // 4)
    receivers = ("rx-01", "rx-01", "RX-01", "", None)
    messages = [
        make_message(
            msg_id, report, second + rng.choice(_DELAYS_SECONDS), rng.choice(receivers)
        )
        for msg_id, (second, report) in zip(msg_ids, events)
    ]
    return [
        *messages,
        *rng.choices(messages, k=80),
        make_message(2**63 - 1, {}, 0, "rx-99"),
    ]


def _make_file_lines(reports: list[dict]) -> list[tuple]:
    """Distribute the archive's reports round-robin across CSV files, returning one row per line."""
    return [
        (f"positions-2021-12-25-0{file_no}.csv", line_no, line)
        for file_no in range(3)
        for line_no, line in enumerate(to_csv_lines(reports[file_no::3]), start=1)
    ]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    raw_mmsis = (
        *(str(ALDER + i) for i in range(5)),
        f" {ALDER}.0",
        str(SHARED_MMSI),
        "junk",
        None,
    )
    verdicts = ("routine", "planned", "near_miss", "contact", None)
    times = (
        None,
        *(
            timestamp_at(60 * minute + offset)
            for minute in range(-90, 60, 10)
            for offset in (0, 0.5)
        ),
    )
    return [
        (
            review_id,
            rng.choice(raw_mmsis),
            rng.choice(raw_mmsis),
            rng.choice(times),
            rng.choice(verdicts),
        )
        for review_id in range(-5, 55)
    ]


def _make_run_row(
    run_id: int,
    center: tuple[float, float],
    radius_nm: float,
    time_delta_seconds: int,
    distance_nm: float,
) -> tuple:
    period = (datetime(2021, 12, 1), datetime(2022, 1, 1))
    cleaning_thresholds = (1.0, 55.0, 65.0, 30)
    return (
        run_id,
        f"run {run_id}",
        *period,
        *center,
        radius_nm,
        *cleaning_thresholds,
        time_delta_seconds,
        distance_nm,
        0.05,
        10,
        100,
    )
