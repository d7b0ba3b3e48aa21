"""Detection parameters: time period, area, and movement and proximity thresholds."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from closequarters.functions.clock import MAX_DURATION_SECONDS
from closequarters.functions.geo import HALF_CIRCUMFERENCE_NM

# Navigational status keywords that mark a vessel as not under way.
STATIONARY_STATUSES = ("anchor", "moored", "aground", "not defined", "reserved")

# A reporting gap longer than this counts as a silence and ends a voyage, stop or visit.
SILENCE_SECONDS = 1800
# An episode ends when a vessel pair has no close encounter for longer than this.
EPISODE_GAP_SECONDS = 600
# Maximum delay between event time and arrival for a live message to count as timely.
MAX_DELAY_SECONDS = 600


def _parameter_field(default: Any, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Study:
    """A set of detection parameters. The defaults cover the waters off Bornholm in December 2021.

    Bounds are inclusive, except for ``end``. An infinite bound means no limit. Naive datetimes are treated as UTC.
    """

    start: datetime = _parameter_field(
        datetime(2021, 12, 1, tzinfo=UTC), "start of the period"
    )
    end: datetime = _parameter_field(
        datetime(2022, 1, 1, tzinfo=UTC), "end of the period, excluded"
    )
    center_lat: float = _parameter_field(55.225, "latitude of the center of the area")
    center_lon: float = _parameter_field(14.245, "longitude of the center of the area")
    radius_nm: float = _parameter_field(50.0, "radius of the area")
    min_sog_knots: float = _parameter_field(1.0, "least speed of a vessel under way")
    max_sog_knots: float = _parameter_field(55.0, "greatest believable reported speed")
    stationary_statuses: tuple[str, ...] = _parameter_field(
        STATIONARY_STATUSES, "words in a status that mark a vessel as not under way"
    )
    max_jump_speed_knots: float = _parameter_field(
        65.0, "greatest believable speed between two reports"
    )
    min_jump_dt_seconds: float = _parameter_field(
        30.0, "shortest gap over which that speed is judged"
    )
    keep_short_gaps: bool = _parameter_field(
        False, "keep reports that follow a shorter gap"
    )
    max_time_delta_seconds: int = _parameter_field(
        60, "greatest time between the reports of a candidate"
    )
    max_candidate_distance_nm: float = _parameter_field(
        0.25, "greatest separation of a candidate"
    )
    physical_collision_distance_nm: float = _parameter_field(
        0.05, "separation that suggests contact"
    )
    trajectory_minutes: int = _parameter_field(
        10, "track length either side of an encounter"
    )
    top_candidates: int = _parameter_field(100, "length of the candidate list")
    time_bucket_seconds: int | None = _parameter_field(
        None, "search bucket length; affects speed only"
    )
    grid_degrees: float | None = _parameter_field(
        None, "search cell size; affects speed only"
    )

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            timestamp = getattr(self, name)
            utc_timestamp = (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
            object.__setattr__(self, name, utc_timestamp)
        for name, value in vars(self).items():
            if isinstance(value, float) and math.isnan(value):
                raise ValueError(f"{name} must be a number, not {value}")
        if abs(self.center_lat) > 90 or abs(self.center_lon) > 180:
            raise ValueError(f"no such center: {self.center_lat}, {self.center_lon}")

    @property
    def trajectory_seconds(self) -> int:
        return min(max(self.trajectory_minutes, 0) * 60, MAX_DURATION_SECONDS)

    @property
    def list_length(self) -> int:
        """``top_candidates`` clamped to the non-negative 32-bit integer range used for ranks."""
        return min(max(self.top_candidates, 0), 2**31 - 1)

    def worldwide(self) -> Study:
        """Return a copy of this study with a radius that covers the globe."""
        return replace(self, radius_nm=HALF_CIRCUMFERENCE_NM)


DEFAULT_STUDY = Study()
