"""Data quality checks: column profiles, cleaning audits, duplicates, reporting gaps and feed delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closequarters.functions.clock import MICROS_PER_SECOND, seconds_between
from closequarters.functions.columns import first_failed_check
from closequarters.functions.geo import haversine_nm
from closequarters.functions.text import decimal_number, report_time, whole_number
from closequarters.operators import filters
from closequarters.operators.cleaning import (
    FIX_COLUMNS,
    follows_short_gap,
    is_jump,
    get_track_columns,
    compute_track_steps,
)
from closequarters.operators.copies import deduplicate_with_counts
from closequarters.operators.ranks import get_values_at_ranks
from closequarters.operators.sequences import sessionize
from closequarters.operators.tracks import deduplicate_per_second
from closequarters.sources.dataset import RAW_COLUMNS
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, MAX_DELAY_SECONDS, SILENCE_SECONDS, Study

_DECIMAL_COLUMNS = ("latitude", "longitude", "sog", "cog", "length_m", "width_m")


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw column: null, blank, unparseable and distinct counts, and the most frequent value.

    All columns are counted in a single scan, and each distinct value is parsed only once.
    """
    column = F.col("column_name")
    value = F.col("value")
    is_unparseable = (
        F.when(column == "report_time", report_time(value).isNull())
        .when(column == "mmsi", whole_number(value).isNull())
        .when(column.isin(*_DECIMAL_COLUMNS), decimal_number(value).isNull())
    )
    frequencies = (
        raw.unpivot([], list(RAW_COLUMNS), "column_name", "value")
        .groupBy(column, value)
        .count()
    )
    # Add a zero-count row per column so that empty input still produces a profile.
    zero_counts = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(RAW_COLUMNS))), F.lit(None), F.lit(0)
    )
    return (
        frequencies.union(zero_counts)
        .withColumn("unreadable", is_unparseable)
        .groupBy(column)
        .agg(
            F.expr("sum(if(value is null, count, 0)) as null_count"),
            F.expr("sum(if(trim(value) = '', count, 0)) as blank_count"),
            F.expr(
                "sum(int(unreadable) * if(trim(value) != '', count, 0)) as unreadable_count"
            ),
            F.expr("count(value) as distinct_count"),
            F.expr("max(length(value)) as max_length"),
            F.expr(
                "min(if(value is null, null, struct(-count as rarity, value))) as top"
            ),
        )
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.rarity")}
        )
        .drop("top")
    )


def cleaning_funnel(reports: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count the rows and vessels remaining after each cleaning rule, in a single scan of the reports."""
    row_checks = {
        "period": filters.in_period(study),
        "mmsi": filters.has_vessel_id(),
        "coordinates": filters.has_position(),
        "area": filters.in_area(study),
        "speed_present": F.isnotnull("sog"),
        "speed_range": filters.has_moving_speed(study),
        "status": filters.has_moving_status(study),
    }
    step_checks = {
        "short_gap": F.lit(study.keep_short_gaps) | ~follows_short_gap(study),
        "jump": ~is_jump(study),
    }
    stages = ["read", *row_checks, *step_checks]

    def last_stage_passed(checks: dict[str, Column]) -> Column:
        checks_by_previous_stage = {
            stages.index(name): check for name, check in checks.items()
        }
        return first_failed_check(
            checks_by_previous_stage, max(checks_by_previous_stage) + 1
        )

    is_moving = F.col("reached") > len(row_checks)
    # Only moving reports keep their timestamp and position, so the rest deduplicate to a few rows per vessel.
    report_counts = stage(
        deduplicate_with_counts(
            reports.withColumn("reached", last_stage_passed(row_checks)).select(
                "mmsi",
                "reached",
                *(F.when(is_moving, F.col(name)).alias(name) for name in FIX_COLUMNS),
            )
        )
    )
    steps = compute_track_steps(report_counts.filter(is_moving).drop("reached"))
    remaining_counts = (
        steps.select("mmsi", last_stage_passed(step_checks).alias("reached"), "copies")
        .unionByName(report_counts.filter(~is_moving).drop(*FIX_COLUMNS))
        .groupBy("mmsi", "reached")
        .agg(F.sum("copies").alias("copies"))
        .selectExpr("mmsi", "copies", "explode(sequence(1, reached)) as stage_no")
        .groupBy("stage_no")
        .agg(
            F.sum("copies").alias("rows_left"),
            F.count_distinct("mmsi").alias("vessels_left"),
        )
    )
    stage_names = reports.sparkSession.range(1).select(F.posexplode(F.lit(stages)))
    rows_removed = F.lag("rows_left").over(Window.orderBy("stage_no")) - F.col(
        "rows_left"
    )
    return (
        stage_names.selectExpr("pos + 1 as stage_no", "col as stage")
        .join(remaining_counts, "stage_no", "left")
        .fillna(0)
        .withColumn("rows_removed", F.zeroifnull(rows_removed))
        .select("stage_no", "stage", "rows_left", "rows_removed", "vessels_left")
    )


def audit_jump_filter(steps: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count each vessel's track steps by jump filter category."""
    short_gap = follows_short_gap(study)
    jump = is_jump(study)
    categories = {
        "same_second": F.col("gap_seconds") == 0,
        "short_gaps": short_gap,
        "jumps": jump,
        "plausible": (F.col("gap_seconds") > 0) & ~short_gap & ~jump,
    }
    dropped_expr = "jumps" if study.keep_short_gaps else "jumps - short_gaps"
    return (
        steps.groupBy("mmsi")
        .agg(
            F.sum("copies").alias("moving_points"),
            *(
                F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ),
            F.max(F.when(jump, F.col("observed_speed_knots"))).alias("max_jump_knots"),
        )
        .withColumn(
            "kept_share", F.expr(f"(moving_points - {dropped_expr}) / moving_points")
        )
        .select("mmsi", "moving_points", *categories, "kept_share", "max_jump_knots")
    )


def deduplicate_reports(valid_reports: DataFrame) -> DataFrame:
    """Keep one report per vessel and second, with counts of its source rows and distinct positions."""
    return deduplicate_per_second(
        valid_reports.select("mmsi", *get_track_columns("name")),
        F.count("*").alias("copies"),
        F.count_distinct("lat", "lon").alias("distinct_places"),
    )


def reporting_gaps(
    valid_reports: DataFrame,
    study: Study = DEFAULT_STUDY,
    session_gap_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Return reporting gaps that began while a vessel was moving in the area, with its next reported position.

    A gap lies between two reporting sessions, so only each session's first and last reports are shuffled.
    """
    last_report = F.struct(
        *get_track_columns("nav_status"),
        filters.is_moving_in_area(study).alias("moving"),
    )
    sessions = sessionize(
        valid_reports,
        ["mmsi"],
        session_gap_seconds,
        {"first": (F.min, F.struct(*FIX_COLUMNS)), "last": (F.max, last_report)},
    )
    return (
        sessions.withColumn(
            "next",
            F.lead("first").over(Window.partitionBy("mmsi").orderBy("start_time")),
        )
        .filter("last.moving and next is not null")
        .select(
            "mmsi",
            F.col("end_time").alias("gap_start"),
            F.col("next.event_time").alias("gap_end"),
            seconds_between("end_time", "next.event_time").alias("gap_seconds"),
            F.col("last.lat").alias("from_lat"),
            F.col("last.lon").alias("from_lon"),
            F.col("next.lat").alias("to_lat"),
            F.col("next.lon").alias("to_lon"),
            haversine_nm("last.lat", "last.lon", "next.lat", "next.lon").alias(
                "distance_nm"
            ),
        )
    )


def feed_delay_by_receiver(
    feed: DataFrame, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Count early, on-time and late messages per shore receiver, with the exact median and p95 delay."""
    delay = (
        F.unix_micros("received_at") - F.unix_micros(report_time("report_time"))
    ) / MICROS_PER_SECOND
    deliveries = feed.selectExpr(
        "msg_id", "coalesce(receiver, '') as receiver", "received_at", "report_time"
    )
    messages = stage(
        deduplicate_with_counts(deliveries).select(
            "receiver", "copies", delay.alias("delay")
        )
    )
    counts = messages.groupBy("receiver").agg(
        F.expr("sum(copies) as deliveries"),
        F.expr("count(*) as messages"),
        F.expr("count_if(delay is null) as undated"),
        F.expr("count_if(delay < 0) as early"),
        F.expr(f"count_if(delay between 0 and {max_delay_seconds}) as timely"),
        F.expr(f"count_if(delay > {max_delay_seconds}) as late"),
    )
    percentiles = get_values_at_ranks(
        messages.filter("delay >= 0"),
        ["receiver"],
        "delay",
        {
            "median_delay_seconds": "(n + 1) div 2",
            "p95_delay_seconds": "(95 * n + 99) div 100",
        },
    )
    return counts.join(percentiles, "receiver", "left")
