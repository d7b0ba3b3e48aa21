"""Row-level filters that check whether a typed report is valid, in the study area and under way."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.columns import reusable
from closequarters.functions.geo import (
    HALF_CIRCUMFERENCE_NM,
    haversine_nm,
    in_bounding_box,
)
from closequarters.study import DEFAULT_STUDY, Study

# A vessel's MMSI has nine digits.
MIN_MMSI = 100_000_000
MAX_MMSI = 999_999_999


def in_period(study: Study) -> Column:
    event_time = F.col("event_time")
    return (event_time >= F.lit(study.start)) & (event_time < F.lit(study.end))


def has_vessel_id() -> Column:
    return F.col("mmsi").between(MIN_MMSI, MAX_MMSI)


def has_position() -> Column:
    return F.expr("lat >= -90 and lat <= 90 and lon >= -180 and lon <= 180")


@reusable
def is_valid(study: Study) -> Column:
    """Check whether a report is in the study period and has a well-formed MMSI and valid coordinates."""
    return in_period(study) & has_vessel_id() & has_position()


def center_distance_nm(study: Study) -> Column:
    return haversine_nm("lat", "lon", study.center_lat, study.center_lon)


def in_area_box(study: Study) -> Column:
    return in_bounding_box(study.center_lat, study.center_lon, study.radius_nm)


@reusable
def in_area(study: Study) -> Column:
    """Check whether a report is within the study radius. A bounding box check skips haversine for distant rows."""
    if study.radius_nm >= HALF_CIRCUMFERENCE_NM:
        return F.lit(True)
    return in_area_box(study) & (center_distance_nm(study) <= study.radius_nm)


def has_moving_speed(study: Study) -> Column:
    return F.col("sog").between(study.min_sog_knots, study.max_sog_knots)


def has_moving_status(study: Study) -> Column:
    status = F.col("nav_status")
    conditions = (
        ~status.contains(keyword.lower()) for keyword in study.stationary_statuses
    )
    return reduce(and_, conditions, F.lit(True))


@reusable
def is_under_way(study: Study) -> Column:
    """Check whether both speed and navigational status indicate a moving vessel."""
    return has_moving_speed(study) & has_moving_status(study)


def is_moving_in_area(study: Study) -> Column:
    return is_under_way(study) & in_area(study)


def with_center_distance(reports: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add ``distance_to_center_nm``."""
    return reports.withColumn("distance_to_center_nm", center_distance_nm(study))


def filter_valid_positions(
    reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return valid reports, regardless of location or speed."""
    return reports.filter(is_valid(study))


def filter_area_positions(
    reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return valid reports within the study radius."""
    return reports.filter(is_valid(study) & in_area(study))


def filter_moving_positions(
    reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return valid reports from vessels under way within the study radius."""
    return reports.filter(is_valid(study) & is_moving_in_area(study))
