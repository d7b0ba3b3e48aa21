"""Ten-minute vessel position forecasts using dead reckoning with corrections learned from historical tracks.

The model is a lookup table keyed by grid cell, heading and speed. It stores along-track and cross-track
displacement as fractions of the dead-reckoned distance, which captures where vessels turn or slow down.
Keys with too few vessels fall back to the global correction for their speed band.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between, add_seconds
from closequarters.functions.geo import (
    chart_position,
    is_valid_course,
    haversine_nm,
    map_cell,
    chart_to_lat_lon,
    velocity_knots,
)
from closequarters.operators.tracks import (
    MAX_INTERPOLATION_SECONDS,
    build_legs,
    explode_legs_by_minute,
)
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study

HORIZON_SECONDS = 600
CELL_DEGREES = 0.05
HEADING_STEP_DEGREES = 30
SPEED_STEP_KNOTS = 5
MIN_VESSELS = 8

_CORRECTION_KEYS = ["speed_band", "heading_band", "lat_cell", "lon_cell"]


def build_forecast_examples(
    points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build one example per vessel and minute that has a known position ``HORIZON_SECONDS`` later.

    Apart from the targets ``actual_lat`` and ``actual_lon``, an example holds only data available at that minute:
    the vessel's latest report and the dead-reckoned east and north displacement from it.
    """
    east, north = chart_position("lat", "lon", "previous.lat", "previous.lon")
    course = F.coalesce(
        F.when(is_valid_course("cog"), F.col("cog")),
        F.when(is_valid_course("previous.cog"), F.col("previous.cog")),
        F.pmod(F.degrees(F.atan2(east, north)), F.lit(360)),
    )
    resampled = stage(
        explode_legs_by_minute(build_legs(points, study)).select(
            "mmsi",
            "minute_time",
            "minute_lat",
            "minute_lon",
            "event_time",
            "lat",
            "lon",
            "sog",
            course.alias("course"),
        )
    )
    targets = resampled.select(
        "mmsi",
        add_seconds("minute_time", -HORIZON_SECONDS).alias("minute_time"),
        F.col("minute_lat").alias("actual_lat"),
        F.col("minute_lon").alias("actual_lon"),
    )
    hours = (seconds_between("event_time", "minute_time") + HORIZON_SECONDS) / 3600
    run_east, run_north = (
        F.zeroifnull(knots * hours) for knots in velocity_knots("sog", "course")
    )
    return resampled.join(targets, ["mmsi", "minute_time"]).select(
        "mmsi",
        "minute_time",
        "actual_lat",
        "actual_lon",
        "lat",
        "lon",
        run_east.alias("run_east"),
        run_north.alias("run_north"),
        F.floor(F.col("sog") / SPEED_STEP_KNOTS).alias("speed_band"),
        F.floor(F.col("course") / HEADING_STEP_DEGREES).alias("heading_band"),
        *map_cell(degrees=CELL_DEGREES),
    )


def fit_corrections(examples: DataFrame) -> DataFrame:
    """Fit along-track (``ahead``) and cross-track (``aside``) factors per correction key and, with a null cell, per speed band.

    Each factor is its dead-reckoning value clamped to the interquartile range across vessels. Where vessels
    disagree, dead reckoning is the best estimate and their mean would only add noise.
    """
    east, north = chart_position("actual_lat", "actual_lon", "lat", "lon")
    run_east = F.col("run_east")
    run_north = F.col("run_north")
    squared_distance = run_east**2 + run_north**2
    factors = {
        "ahead": F.try_divide(east * run_east + north * run_north, squared_distance),
        "aside": F.try_divide(east * run_north - north * run_east, squared_distance),
    }
    clamped_factors = (
        F.expr(
            f"least(greatest({baseline}, percentile_approx({name}, 0.25)), percentile_approx({name}, 0.75)) {name}"
        )
        for name, baseline in (("ahead", 1), ("aside", 0))
    )
    # Average per vessel first, so that a slow vessel with many examples cannot dominate a key.
    return (
        examples.filter("heading_band is not null")
        .groupBy(*_CORRECTION_KEYS, "mmsi")
        .agg(*(F.avg(factor).alias(name) for name, factor in factors.items()))
        .groupingSets([_CORRECTION_KEYS, ["speed_band"]], *_CORRECTION_KEYS)
        .agg(*clamped_factors, F.count("*").alias("votes"))
        .filter(F.col("votes") >= MIN_VESSELS)
        .drop("votes")
    )


def forecast(examples: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``predicted_lat`` and ``predicted_lon``, using plain dead reckoning where no correction applies."""
    fallbacks = corrections.filter("lat_cell is null").selectExpr(
        "speed_band", "ahead as usual_ahead", "aside as usual_aside"
    )
    along_track = F.expr("coalesce(ahead, usual_ahead, 1)")
    cross_track = F.expr("coalesce(aside, usual_aside, 0)")
    east = along_track * F.col("run_east") + cross_track * F.col("run_north")
    north = along_track * F.col("run_north") - cross_track * F.col("run_east")
    lat, lon = chart_to_lat_lon(east, north, "lat", "lon")
    return (
        examples.join(corrections, _CORRECTION_KEYS, "left")
        # Safe to broadcast: one row per speed band, and the maximum plausible speed allows about a dozen.
        .join(F.broadcast(fallbacks), "speed_band", "left").select(
            *examples.columns, lat.alias("predicted_lat"), lon.alias("predicted_lon")
        )
    )


def backtest(
    points: DataFrame, cutoff: datetime, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train on reports before ``cutoff``, forecast every example from then on and compute the error."""
    examples = stage(build_forecast_examples(points, study))
    # Avoid leakage: each target is interpolated using an even later report, which must also precede the cutoff.
    train_end = cutoff - timedelta(seconds=HORIZON_SECONDS + MAX_INTERPOLATION_SECONDS)
    corrections = stage(
        fit_corrections(examples.filter(F.col("minute_time") < F.lit(train_end)))
    )
    position_cols = ("actual_lat", "actual_lon", "predicted_lat", "predicted_lon")
    return forecast(
        examples.filter(F.col("minute_time") >= F.lit(cutoff)), corrections
    ).select(
        "mmsi",
        "minute_time",
        *position_cols,
        haversine_nm(*position_cols).alias("error_nm"),
    )
