"""Vessel motion anomaly scoring against the historical speed and course distribution of each grid cell."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import utc_day
from closequarters.functions.geo import is_valid_course, map_cell
from closequarters.sources.workspace import stage

CELL_DEGREES = 0.1
COURSE_BANDS = 8
SPEED_BANDS = 6
SPEED_STEP_KNOTS = 5

_CELL_KEYS = ["lat_cell", "lon_cell"]


def count_motion_bins(points: DataFrame) -> DataFrame:
    """Count points per vessel, day, cell and ``motion`` bin, which combines a course band and a speed band."""
    speed_band = F.least(
        F.floor(F.col("sog") / SPEED_STEP_KNOTS), F.lit(SPEED_BANDS - 1)
    )
    motion_bin = F.floor(F.col("cog") / (360 / COURSE_BANDS)) * SPEED_BANDS + speed_band
    return (
        points.filter(is_valid_course("cog"))
        .withColumns({"event_day": utc_day("event_time"), "motion": motion_bin})
        .groupBy("mmsi", "event_day", *map_cell(degrees=CELL_DEGREES), "motion")
        .agg(F.sum("copies").alias("points"))
    )


def fit_motion_baseline(counts: DataFrame) -> DataFrame:
    """Compute each cell's total point count and a map from each observed motion bin to its point count."""
    return (
        counts.groupBy(*_CELL_KEYS, "motion")
        .agg(F.sum("points").alias("seen"))
        .groupBy(_CELL_KEYS)
        .agg(
            F.sum("seen").alias("in_cell"),
            F.map_from_entries(F.collect_list(F.struct("motion", "seen"))).alias(
                "by_motion"
            ),
        )
    )


def score_motion(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the mean and maximum surprisal (negative log of a bin's smoothed probability) per vessel and day."""
    inverse_prob = f"(coalesce(in_cell, 0) + {COURSE_BANDS * SPEED_BANDS}) / (coalesce(by_motion[motion], 0) + 1)"
    return (
        counts.join(baseline, _CELL_KEYS, "left")
        .withColumn("surprise", F.expr(f"ln({inverse_prob})"))
        .groupBy("mmsi", "event_day")
        .agg(
            F.expr("sum(points) as points"),
            F.expr("sum(surprise * points) / sum(points) as mean_surprise"),
            F.expr("max(surprise) as max_surprise"),
        )
    )


def score_motion_anomalies(points: DataFrame, first_scored_day: date) -> DataFrame:
    """Fit the baseline on the days before ``first_scored_day`` and score all days from then on."""
    counts = stage(count_motion_bins(points))
    is_scored = F.col("event_day") >= first_scored_day
    return score_motion(
        counts.filter(is_scored), fit_motion_baseline(counts.filter(~is_scored))
    )
