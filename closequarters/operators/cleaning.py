"""Compute track steps and filter position jumps to produce the cleaned points used downstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.clock import seconds_between
from closequarters.functions.columns import reusable
from closequarters.functions.geo import haversine_nm, speed_knots
from closequarters.operators.copies import (
    deduplicate_with_counts,
    expand_duplicates,
    get_first_blocks,
    get_overflow_blocks,
)
from closequarters.operators.filters import (
    filter_moving_positions,
    with_center_distance,
)
from closequarters.operators.parsing import REPORT_COLUMNS, REPORT_SCHEMA
from closequarters.operators.sequences import with_adjacent_rows
from closequarters.study import DEFAULT_STUDY, Study

# Sort order for a vessel's reports. Includes every column so results do not depend on input order.
TRACK_ORDER = (
    "event_time",
    "lat",
    "lon",
    "sog",
    "cog",
    "name",
    "length_m",
    "width_m",
    "nav_status",
    "ship_type",
    "mobile_type",
)
LAST_TRACK_COLUMN = TRACK_ORDER[-1]
# A fix is a timestamp with coordinates; a position is a fix for a specific vessel.
FIX_COLUMNS = ("event_time", "lat", "lon")
POSITION_KEYS = ("mmsi", *FIX_COLUMNS)
FIX_SCHEMA = "mmsi bigint, event_time timestamp, lat double, lon double"
STEP_COLUMNS = ("dt_hours", "segment_nm", "observed_speed_knots")
STEP_ROW_SCHEMA = REPORT_SCHEMA + "".join(
    f", {name} double" for name in ("distance_to_center_nm", *STEP_COLUMNS)
)


def get_track_columns(through: str) -> tuple[str, ...]:
    """Return the ``TRACK_ORDER`` columns up to and including ``through``.

    A job that does not use the later columns can prune them: they only break ties between rows
    that are identical in the columns it reads.
    """
    return TRACK_ORDER[: TRACK_ORDER.index(through) + 1]


def to_counted_reports(
    reports: DataFrame, through: str = LAST_TRACK_COLUMN
) -> DataFrame:
    """Project typed reports to ``mmsi`` and the requested track columns, then deduplicate with counts."""
    return deduplicate_with_counts(reports.select("mmsi", *get_track_columns(through)))


def compute_track_steps(
    counted: DataFrame,
    previous_fixes: DataFrame | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Compute each counted report's elapsed time, distance and speed since the vessel's previous report.

    Adds ``gap_seconds`` and the ``STEP_COLUMNS``, null for a vessel's first report. A duplicated report
    becomes two rows: the first copy, and the remaining copies with zero elapsed time and distance.
    ``previous_fixes`` is the output of ``get_latest_fixes`` for previously processed reports.
    """
    sort_keys = [*(name for name in TRACK_ORDER if name in counted.columns), *tie_break]
    if previous_fixes is not None:
        counted = counted.unionByName(
            previous_fixes.withColumn("copies", F.lit(0)), allowMissingColumns=True
        )
    deltas = with_adjacent_rows(counted, ["mmsi"], sort_keys, FIX_COLUMNS).withColumns(
        {
            "gap": seconds_between("previous.event_time", "event_time"),
            "segment": haversine_nm("lat", "lon", "previous.lat", "previous.lon"),
        }
    )
    # Emit no rows for a previous fix (zero copies), one for a unique report and two for a duplicated one.
    split_duplicates_expr = """inline(slice(
        array(
            named_struct('copies', 1L, 'gap_seconds', gap, 'segment_nm', segment),
            named_struct('copies', copies - 1, 'gap_seconds', 0L, 'segment_nm', 0D)),
        1, int(least(copies, 2))))"""
    data_columns = [name for name in counted.columns if name != "copies"]
    return deltas.selectExpr(*data_columns, split_duplicates_expr).withColumns(
        {
            "dt_hours": F.col("gap_seconds") / 3600.0,
            "observed_speed_knots": speed_knots("segment_nm", "gap_seconds"),
        }
    )


def expand_steps(
    steps: DataFrame,
    study: Study = DEFAULT_STUDY,
    most_copies: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand counted steps with all report columns to one output row per report, in ``STEP_ROW_SCHEMA``."""
    columns = [*REPORT_COLUMNS, "distance_to_center_nm", *STEP_COLUMNS, *keep, "copies"]
    return expand_duplicates(
        with_center_distance(steps, study).select(columns), most_copies
    )


def get_latest_fixes(reports: DataFrame, previous_fixes: DataFrame) -> DataFrame:
    """Return each vessel's latest fix, the only state the jump filter needs between incremental runs."""
    fixes = reports.select("mmsi", *FIX_COLUMNS).unionByName(previous_fixes)
    return (
        fixes.groupBy("mmsi")
        .agg(F.max(F.struct(*FIX_COLUMNS)).alias("last"))
        .select("mmsi", "last.*")
    )


def follows_short_gap(study: Study) -> Column:
    """Check whether a step's time gap is positive but too short for a reliable speed. Never null."""
    gap = F.col("gap_seconds")
    return gap.isNotNull() & (gap > 0) & (gap < study.min_jump_dt_seconds)


def is_jump(study: Study) -> Column:
    """Check whether a step lasts long enough to evaluate and exceeds the maximum plausible speed. Never null."""
    speed = F.col("observed_speed_knots")
    has_reliable_speed = speed.isNotNull() & (
        F.col("gap_seconds") >= study.min_jump_dt_seconds
    )
    return has_reliable_speed & (speed > study.max_jump_speed_knots)


@reusable
def passes_gate(study: Study) -> Column:
    """Build the jump filter predicate, which rejects jumps and, unless the study keeps them, short gaps.

    Each step is measured from the previous report even if that report is dropped, so a single
    outlier removes two reports: the outlier and the one after it.
    """
    return ~is_jump(study) & (F.lit(study.keep_short_gaps) | ~follows_short_gap(study))


def apply_jump_filter(steps: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Keep the counted points that pass the jump filter and drop the step columns."""
    return steps.filter(passes_gate(study)).drop("gap_seconds", *STEP_COLUMNS)


def compute_moving_steps(
    reports: DataFrame,
    study: Study = DEFAULT_STUDY,
    through: str = LAST_TRACK_COLUMN,
    counted: bool = False,
) -> DataFrame:
    """Compute track steps for typed reports from vessels under way in the study area.

    Set ``counted`` for the output of ``deduplicate_with_counts`` to skip the deduplication shuffle.
    """
    moving_reports = filter_moving_positions(reports, study)
    if not counted:
        return compute_track_steps(to_counted_reports(moving_reports, through))
    # Counted rows may differ only in the later columns, so drop those columns after sorting.
    return compute_track_steps(moving_reports).drop(
        *TRACK_ORDER[len(get_track_columns(through)) :]
    )


def compute_moving_steps_in_blocks(
    reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute moving steps for full reports, split into blocks of at most ``COPIES_PER_BLOCK`` for expansion.

    Duplicates always have zero elapsed time and distance, so overflow blocks bypass the sort.
    """
    counted = to_counted_reports(filter_moving_positions(reports, study))
    zero_step = {
        "gap_seconds": F.lit(0),
        "dt_hours": F.lit(0.0),
        "segment_nm": F.lit(0.0),
    }
    overflow_steps = get_overflow_blocks(counted).withColumns(zero_step)
    return compute_track_steps(get_first_blocks(counted)).unionByName(
        overflow_steps, allowMissingColumns=True
    )


def clean_points(
    reports: DataFrame,
    study: Study = DEFAULT_STUDY,
    through: str = LAST_TRACK_COLUMN,
    counted: bool = False,
) -> DataFrame:
    """Return typed reports that are valid, in the area, moving and free of jumps, as counted rows."""
    return apply_jump_filter(
        compute_moving_steps(reports, study, through, counted), study
    )


def select_fixes(points: DataFrame) -> DataFrame:
    """Project counted points to vessel, fix and count, for searches that need only time and location."""
    return points.select("mmsi", *FIX_COLUMNS, "copies")
