"""Approximate aggregations using bounded-size sketches and histograms that are built per task and merged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.functions.clock import utc_day
from closequarters.functions.columns import evaluate_once
from closequarters.functions.geo import map_cell
from closequarters.functions.text import whole_number
from closequarters.operators.ranks import get_values_at_ranks
from closequarters.sources.sinks import read_or_empty, overwrite_partitions

# HyperLogLog with 2^13 registers has a standard error of about 1.2 percent.
HLL_PRECISION = 13
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


class VesselCountSketches:
    """Persisted daily HyperLogLog sketches of the distinct vessels in each map cell.

    Vessel counts can be estimated for any date range without rescanning the reports.
    """

    SCHEMA = "lat_cell bigint, lon_cell bigint, reports bigint, sketch binary, event_day date"

    def __init__(
        self, spark: SparkSession, table: str, cell_degrees: float = 0.1
    ) -> None:
        self._spark = spark
        self._table = table
        self._cell_degrees = cell_degrees

    def add_days(self, valid_reports: DataFrame) -> None:
        """Build sketches from complete days of valid reports and overwrite those days' partitions."""
        day = utc_day("event_time").alias("event_day")
        sketches = valid_reports.groupBy(
            *map_cell(degrees=self._cell_degrees), day
        ).agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("mmsi", HLL_PRECISION).alias("sketch"),
        )
        overwrite_partitions(
            sketches.hint("rebalance", "event_day"), self._table, ["event_day"]
        )

    def between(self, first_day: date, last_day: date) -> DataFrame:
        """Return report counts and estimated vessel counts per cell over an inclusive date range."""
        return self._estimate(
            self._read().filter(F.col("event_day").between(first_day, last_day))
        )

    def by_day_and_month(self) -> DataFrame:
        """Return daily and monthly report counts and vessel estimates per cell, keyed by ``period_label``."""
        labels = "explode(array(string(event_day), left(string(event_day), 7))) as period_label"
        return self._estimate(self._read().selectExpr("*", labels), "period_label")

    def _read(self) -> DataFrame:
        return read_or_empty(self._spark, self._table, self.SCHEMA)

    @staticmethod
    def _estimate(sketches: DataFrame, *period_columns: str) -> DataFrame:
        return sketches.groupBy("lat_cell", "lon_cell", *period_columns).agg(
            F.sum("reports").alias("reports"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vessels"),
        )


def step_quantiles(
    steps: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the reporting interval and implied speed per transmitter type."""
    # Duplicates have a zero time gap, so each remaining step represents exactly one report.
    measures = (
        steps.filter("gap_seconds > 0")
        .fillna("", "mobile_type")
        .unpivot(
            "mobile_type",
            ["gap_seconds", "observed_speed_knots"],
            "measure_name",
            "value",
        )
    )
    quantiles = _estimate_quantiles(
        measures, ["mobile_type", "measure_name"], "value", percentiles
    )
    return quantiles.withColumnRenamed("count", "step_count")


def separation_quantiles(
    candidates: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 90)
) -> DataFrame:
    """Compute daily passing distance percentiles, weighting candidates by ``copies`` instead of exploding them."""
    separations = candidates.select(
        utc_day("collision_time").alias("event_day"), "distance_nm", "copies"
    )
    ranks = {f"at_{p}": f"greatest(ceil(n * {p / 100}BD), 1)" for p in percentiles}
    daily_quantiles = get_values_at_ranks(
        separations,
        ["event_day"],
        "distance_nm",
        ranks,
        weight="copies",
        size="candidates",
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), F.array(*ranks)))
    return daily_quantiles.select(
        "*", exploded.alias("percentile_no", "distance_nm")
    ).select("event_day", "percentile_no", "candidates", "distance_nm")


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    estimates = F.percentile_approx(
        value_column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded = aggregated.select(
        "*", F.explode("estimates").alias("percentile_no", "estimate")
    )
    return exploded.select(*keys, "percentile_no", "count", "estimate")


def find_frequent_transmitters(
    raw_reports: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find MMSIs that account for at least ``min_share`` of all reports with a parseable MMSI, valid or not.

    A frequent-items sketch finds them in one scan without shuffling the MMSIs. Its count error is
    less than a fifth of ``min_share``, so a cutoff at three quarters of that share includes every MMSI
    that reaches ``min_share`` and none below half of it.
    """
    top_k = round(2 / min_share)
    mmsis = raw_reports.select(evaluate_once(mmsi=whole_number("mmsi"))).filter(
        "mmsi is not null"
    )
    return (
        mmsis.selectExpr(
            f"approx_top_k(mmsi, {top_k}, {10 * top_k}) as frequent",
            "count(*) as total_reports",
        )
        .selectExpr("inline(frequent) as (mmsi, reports)", "total_reports")
        .filter(F.col("reports") >= F.col("total_reports") * (0.75 * min_share))
    )
