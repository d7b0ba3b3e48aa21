"""Brute-force reference implementations of the library's computations, in plain Python."""

import math
from collections.abc import Iterable
from itertools import permutations

from closequarters.study import DEFAULT_STUDY, Study
from tests.comparison import group_rows


def distance_nm(a: dict, b: dict) -> float:
    """Return the great-circle distance in nautical miles, computed from the chord length."""

    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3440.065
        * math.asin(min(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2, 1))
    )


def seconds_apart(a: dict, b: dict) -> int:
    return round(abs(a["event_time"] - b["event_time"]).total_seconds())


def close_pairs(
    points: Iterable[dict], max_nm: float, max_seconds: int
) -> list[tuple[dict, dict]]:
    """Return all point pairs from different vessels within the distance and time limits, in both orders."""
    return [
        (a, b)
        for a, b in permutations(points, 2)
        if a["mmsi"] != b["mmsi"]
        and seconds_apart(a, b) <= max_seconds
        and distance_nm(a, b) <= max_nm
    ]


def tracks(reports: Iterable[dict]) -> list[list[dict]]:
    """Group reports by vessel, sorted by time, position and speed."""
    sorted_reports = sorted(
        reports, key=lambda row: (row["event_time"], row["lat"], row["lon"], row["sog"])
    )
    return list(group_rows(sorted_reports, "mmsi").values())


def clean_points(
    valid_reports: Iterable[dict], study: Study = DEFAULT_STUDY
) -> list[dict]:
    center = {"lat": study.center_lat, "lon": study.center_lon}
    moving_reports = [
        report
        for report in valid_reports
        if report["sog"] is not None
        and study.min_sog_knots <= report["sog"] <= study.max_sog_knots
        and not any(
            status in report["nav_status"] for status in study.stationary_statuses
        )
        and distance_nm(report, center) <= study.radius_nm
    ]
    return [
        current
        for track in tracks(moving_reports)
        for previous, current in zip([None, *track], track)
        if previous is None
        or seconds_apart(previous, current) == 0
        or is_plausible_move(previous, current, study)
    ]


def is_plausible_move(earlier: dict, later: dict, study: Study = DEFAULT_STUDY) -> bool:
    gap = seconds_apart(earlier, later)
    return (
        gap >= study.min_jump_dt_seconds
        and distance_nm(earlier, later) / gap * 3600 <= study.max_jump_speed_knots
    )
