"""Closest point of approach (CPA) analysis using interpolated tracks and projected courses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_day,
    truncate_to_minute,
)
from closequarters.functions.columns import evaluate_once
from closequarters.functions.geo import (
    CHART_NM_PER_DEGREE,
    HALF_CIRCUMFERENCE_NM,
    NM_PER_DEGREE,
    is_valid_course,
    haversine_nm,
    velocity_knots,
    wrap_degrees,
)
from closequarters.operators.cleaning import get_track_columns
from closequarters.operators.grid import self_join_by_cell, place_extents
from closequarters.operators.pairs import PAIR_KEYS
from closequarters.operators.proximity import CELL_SIZE_FACTOR, close_pairs
from closequarters.operators.tracks import build_legs, interpolate_position
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

# Must divide a day evenly so that no segment crosses midnight.
SEGMENT_SECONDS = 120
TYPICAL_SEGMENT_NM = 0.25
# Within a segment, planar and spherical distances differ by less than this factor up to 88 degrees latitude.
PLANAR_TOLERANCE_FACTOR = 1.03


def interpolated_closest_approaches(
    points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the minimum same-second distance per day and vessel pair, if within the candidate distance.

    Comparing all vessels at every second would multiply the row count by the reporting interval. Instead,
    legs are split into short segments and self-joined on time bucket and grid cell. A planar approximation
    prefilters the segment pairs, and each remaining pair is evaluated at only four timestamps.
    """
    max_distance_nm = min(study.max_candidate_distance_nm, HALF_CIRCUMFERENCE_NM)
    radius_nm = (
        F.col("half_length_nm") + max_distance_nm / 2
    ) * PLANAR_TOLERANCE_FACTOR
    extents = place_extents(
        "middle_lat",
        "middle_lon",
        radius_nm,
        CELL_SIZE_FACTOR * (max(max_distance_nm, 0) + TYPICAL_SEGMENT_NM),
    )
    segment_pairs = self_join_by_cell(
        stage(_split_legs_into_segments(build_legs(points, study))),
        extents,
        owner="mmsi",
        same=["bucket"],
    ).withColumns(
        {
            "since": F.greatest("first_second_a", "first_second_b"),
            "until": F.least("last_second_a", "last_second_b"),
        }
    )
    close_segment_pairs = _filter_close_segment_pairs(
        segment_pairs.filter("since <= until"), max_distance_nm
    )

    second = F.col("second")
    distance_time_sort_key = (
        F.floor(F.col("distance_nm") * 1e10) * SECONDS_PER_DAY + second
    )
    return (
        _explode_candidate_seconds(close_segment_pairs)
        .withColumn("distance_nm", _distance_at(second))
        .groupBy(utc_day(F.timestamp_seconds("since")).alias("event_day"), *PAIR_KEYS)
        .agg(
            F.min("distance_nm").alias("distance_nm"),
            F.timestamp_seconds(F.min_by(second, distance_time_sort_key)).alias(
                "closest_time"
            ),
        )
        .filter(F.col("distance_nm") <= max_distance_nm)
    )


def _split_legs_into_segments(vessel_legs: DataFrame) -> DataFrame:
    """Split legs at time bucket boundaries and compute each segment's bounding circle."""
    start = F.expr(f"greatest(first_second, bucket * {SEGMENT_SECONDS})")
    end = F.expr(f"least(last_second, (bucket + 1) * {SEGMENT_SECONDS} - 1)")
    lat, lon = interpolate_position(start)
    middle_lat, middle_lon = interpolate_position((start + end) / 2)
    degrees_per_second = F.expr("hypot(lat_rate, lon_rate * cos(radians(lat)))")
    buckets = f"sequence(floor(first_second / {SEGMENT_SECONDS}), floor(last_second / {SEGMENT_SECONDS}))"
    return vessel_legs.selectExpr("*", f"explode({buckets}) as bucket").select(
        "mmsi",
        "bucket",
        start.alias("first_second"),
        end.alias("last_second"),
        lat.alias("lat"),
        lon.alias("lon"),
        "lat_rate",
        "lon_rate",
        middle_lat.alias("middle_lat"),
        middle_lon.alias("middle_lon"),
        (degrees_per_second * (end - start) * (NM_PER_DEGREE / 2)).alias(
            "half_length_nm"
        ),
    )


def _filter_close_segment_pairs(
    segment_pairs: DataFrame, max_distance_nm: float
) -> DataFrame:
    """Keep segment pairs that may come within ``max_distance_nm``, using a planar approximation."""
    start = F.col("since")
    lon_scale = F.expr("cos(radians(lat_a))")
    (lat_a, lon_a), (lat_b, lon_b) = interpolate_position(
        start, "_a"
    ), interpolate_position(start, "_b")
    relative_motion = evaluate_once(
        north=lat_b - lat_a,
        east=wrap_degrees(lon_b - lon_a) * lon_scale,
        north_rate=F.expr("lat_rate_b - lat_rate_a"),
        east_rate=F.expr("lon_rate_b - lon_rate_a") * lon_scale,
    )
    seconds_to_cpa = F.least(
        F.greatest(_time_to_closest_approach(), F.lit(0.0)), F.expr("until - since")
    )
    min_distance_degrees = F.hypot(*_offset_after(seconds_to_cpa))
    return segment_pairs.select("*", relative_motion).filter(
        min_distance_degrees
        <= max_distance_nm * PLANAR_TOLERANCE_FACTOR / NM_PER_DEGREE
    )


def _explode_candidate_seconds(segment_pairs: DataFrame) -> DataFrame:
    """Explode each segment pair into one row per ``second`` at which its closest approach may occur.

    Over such a short interval the squared distance is a parabola, determined by three samples. Its minimum
    is at one of the two whole seconds around the vertex, or at an endpoint.
    """
    start, end = F.col("since"), F.col("until")
    squared_distances = evaluate_once(
        early=_distance_at(start) ** 2,
        midway=_distance_at((start + end) / 2) ** 2,
        late=_distance_at(end) ** 2,
    )
    vertex = "(since + until) / 2 + (until - since) / 4 * try_divide(early - late, early - 2 * midway + late)"
    return (
        segment_pairs.select("*", squared_distances)
        .withColumn("vertex", F.expr(f"least(greatest({vertex}, since), until)"))
        .selectExpr(
            "*", "explode(array(since, floor(vertex), ceil(vertex), until)) as second"
        )
    )


def _distance_at(second: Column) -> Column:
    return haversine_nm(
        *interpolate_position(second, "_a"), *interpolate_position(second, "_b")
    )


def collision_course_warnings(
    points: DataFrame,
    study: Study = DEFAULT_STUDY,
    range_nm: float = 1.0,
    lookahead_seconds: int = 600,
) -> DataFrame:
    """Return, per minute, the pairs in range that are on course to pass within the candidate distance.

    Projections use each vessel's latest point with a valid course in that minute.
    """
    latest_points = stage(
        points.filter(is_valid_course("cog"))
        .groupBy("mmsi", truncate_to_minute("event_time").alias("minute_start"))
        .agg(F.max(F.struct(*get_track_columns("cog"))).alias("last"))
        .select("mmsi", "minute_start", "last.*")
    )
    pairs = close_pairs(latest_points, range_nm, max_seconds=0, time="minute_start")

    (east_a, north_a), (east_b, north_b) = velocity_knots(
        "sog_a", "cog_a"
    ), velocity_knots("sog_b", "cog_b")
    reference_time = F.greatest("event_time_a", "event_time_b")
    hours_a, hours_b = (
        seconds_between(f"event_time_{side}", reference_time) / 3600 for side in "ab"
    )
    north_offset_nm = F.expr("lat_b - lat_a") * CHART_NM_PER_DEGREE
    nm_per_lon_degree = (
        F.expr("cos(radians((lat_a + lat_b) / 2))") * CHART_NM_PER_DEGREE
    )
    east_offset_nm = wrap_degrees(F.expr("lon_b - lon_a")) * nm_per_lon_degree
    relative_motion = pairs.select(
        F.col("minute_start_a").alias("minute_start"),
        *PAIR_KEYS,
        F.col("distance_nm").alias("range_nm"),
        evaluate_once(
            north=north_offset_nm + north_b * hours_b - north_a * hours_a,
            east=east_offset_nm + east_b * hours_b - east_a * hours_a,
            north_rate=(north_b - north_a) / 3600,
            east_rate=(east_b - east_a) / 3600,
        ),
    )
    return (
        relative_motion.withColumn("approach_seconds", _time_to_closest_approach())
        .withColumn("approach_nm", F.hypot(*_offset_after(F.col("approach_seconds"))))
        .filter(F.col("approach_seconds").between(1, lookahead_seconds))
        .filter(F.col("approach_nm") <= study.max_candidate_distance_nm)
        .select(
            "minute_start", *PAIR_KEYS, "range_nm", "approach_seconds", "approach_nm"
        )
    )


def _time_to_closest_approach() -> Column:
    """Return the time that minimizes the ``north``/``east`` offset at constant velocity; null if no relative motion."""
    return F.expr(
        "try_divide(-(north * north_rate + east * east_rate), north_rate * north_rate + east_rate * east_rate)"
    )


def _offset_after(seconds: Column) -> tuple[Column, Column]:
    return (
        F.col("north") + F.col("north_rate") * seconds,
        F.col("east") + F.col("east_rate") * seconds,
    )
