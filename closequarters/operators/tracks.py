"""Build tracks from cleaned points: extract them around encounters or interpolate between reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between
from closequarters.functions.geo import haversine_nm, speed_knots, wrap_degrees
from closequarters.operators.cleaning import FIX_COLUMNS, TRACK_ORDER, get_track_columns
from closequarters.operators.intervals import join_points_in_window
from closequarters.operators.pairs import explode_pair_vessels
from closequarters.operators.sequences import with_adjacent_rows
from closequarters.operators.vessels import UNKNOWN_NAME
from closequarters.study import DEFAULT_STUDY, Study

TRACK_EXPORT_COLUMNS = ("mmsi", "name", "event_time", "lat", "lon", "sog", "cog")
MAX_INTERPOLATION_SECONDS = 600


def get_encounter_tracks(
    ranked_df: DataFrame, points_df: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return both vessels' points, with ``copies``, within ``trajectory_minutes`` of each ranked encounter."""
    encounter_times_df = explode_pair_vessels(ranked_df).select(
        "encounter_rank", "mmsi", "collision_time"
    )
    return join_points_in_window(
        encounter_times_df, points_df, "collision_time", study.trajectory_seconds
    )


def build_encounter_paths(tracks_df: DataFrame) -> DataFrame:
    """Aggregate ``get_encounter_tracks`` output into one labeled path, with endpoints, per encounter and vessel.

    Each path covers only the few minutes around one encounter, never a vessel's whole track.
    """
    point = F.struct(*get_track_columns("name"), "copies")
    return (
        tracks_df.groupBy("encounter_rank", "mmsi", "collision_time")
        .agg(
            F.sort_array(F.collect_list(point)).alias("points"),
            F.sum("copies").alias("point_count"),
        )
        .selectExpr(
            "encounter_rank",
            "mmsi",
            "collision_time",
            f"coalesce(nullif(points[0].name, ''), '{UNKNOWN_NAME}') as track_label",
            "point_count",
            "points[0].lat as first_lat",
            "points[0].lon as first_lon",
            "element_at(points, -1).lat as last_lat",
            "element_at(points, -1).lon as last_lon",
            """flatten(transform(points, point -> array_repeat(
                named_struct('event_time', point.event_time, 'lat', point.lat, 'lon', point.lon),
                int(point.copies)))) as path""",
        )
    )


def deduplicate_per_second(
    reports_df: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first report in track order per vessel and second, adding ``aggregates`` over that second.

    ``within`` lists additional grouping columns.
    """
    keys = [*within, "mmsi", "event_time"]
    tiebreak_cols = [name for name in TRACK_ORDER[1:] if name in reports_df.columns]
    deduplicated_df = reports_df.groupBy(keys).agg(
        F.min(F.struct(tiebreak_cols)).alias("first"), *aggregates
    )
    return deduplicated_df.select(
        ["first.*" if name == "first" else name for name in deduplicated_df.columns]
    )


def with_adjacent_fixes(points_df: DataFrame) -> DataFrame:
    """Deduplicate to one point per vessel and second, and add the ``previous`` and ``following`` points."""
    order_cols = [name for name in TRACK_ORDER if name in points_df.columns]
    return with_adjacent_rows(
        points_df.select("mmsi", *order_cols),
        ["mmsi"],
        order_cols,
        order_cols,
        one_per_instant=True,
    )


def build_legs(points_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build a leg, the interval over which position is interpolated, for each row of ``with_adjacent_fixes``.

    A leg runs from ``first_second``, the point's timestamp, to ``last_second``, one second before the next
    point, at ``lat_rate`` and ``lon_rate`` degrees per second. If the gap or implied speed to the next point
    is too large to interpolate, the leg covers only its first second. A vessel's legs never overlap.
    """
    next_time, next_lat, next_lon = (F.col(f"following.{name}") for name in FIX_COLUMNS)
    gap = seconds_between("event_time", next_time)
    speed = speed_knots(haversine_nm("lat", "lon", next_lat, next_lon), gap)
    can_interpolate = (gap <= MAX_INTERPOLATION_SECONDS) & (
        speed <= study.max_jump_speed_knots
    )
    duration = F.col("duration")
    zero_rate = F.lit(0.0)
    return (
        with_adjacent_fixes(points_df)
        .withColumn("duration", F.when(can_interpolate, gap))
        .withColumns(
            {
                "first_second": F.unix_seconds("event_time"),
                "last_second": F.expr(
                    "unix_seconds(event_time) + coalesce(duration - 1, 0)"
                ),
                "lat_rate": F.coalesce((next_lat - F.col("lat")) / duration, zero_rate),
                "lon_rate": F.coalesce(
                    wrap_degrees(next_lon - F.col("lon")) / duration, zero_rate
                ),
            }
        )
        .drop("duration", "following")
    )


def interpolate_position(
    epoch_seconds: Column, suffix: str = ""
) -> tuple[Column, Column]:
    """Interpolate latitude and longitude at ``epoch_seconds`` along the leg whose columns end in ``suffix``."""
    elapsed = epoch_seconds - F.col(f"first_second{suffix}")
    lat = F.col(f"lat{suffix}") + F.col(f"lat_rate{suffix}") * elapsed
    lon = F.col(f"lon{suffix}") + F.col(f"lon_rate{suffix}") * elapsed
    return lat, wrap_degrees(lon)


def explode_legs_by_minute(legs_df: DataFrame) -> DataFrame:
    """Explode legs into one row per minute boundary, adding ``minute_time``, ``minute_lat`` and ``minute_lon``."""
    first_minute = "ceil(first_second / 60) * 60"
    lat, lon = interpolate_position(F.col("second"))
    return (
        legs_df.filter(f"{first_minute} <= last_second")
        .selectExpr(
            "*", f"explode(sequence({first_minute}, last_second, 60)) as second"
        )
        .withColumns(
            {
                "minute_time": F.timestamp_seconds("second"),
                "minute_lat": lat,
                "minute_lon": lon,
            }
        )
        .drop("second")
    )


def resample_tracks(points_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Resample each vessel's track to whole minutes, interpolating between points but never extrapolating."""
    return explode_legs_by_minute(build_legs(points_df, study)).selectExpr(
        "mmsi",
        "minute_time",
        "minute_lat as lat",
        "minute_lon as lon",
        "minute_time != event_time as interpolated",
    )
