"""End-to-end detection, from parsed reports to the closest encounter, candidate list, tracks and summary."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.operators.candidates import (
    CANDIDATE_COLUMNS,
    LAST_CANDIDATE_TRACK_COLUMN,
    prune_points_for_top_candidates,
    count_candidates_by_period,
    top_candidates,
    with_contact_columns,
)
from closequarters.operators.cleaning import clean_points, get_track_columns
from closequarters.operators.copies import expand_duplicates, get_max_copies
from closequarters.operators.maps import build_encounter_maps
from closequarters.operators.pairs import explode_pair_vessels
from closequarters.operators.tracks import TRACK_EXPORT_COLUMNS, get_encounter_tracks
from closequarters.operators.vessels import fill_missing_names
from closequarters.sources.sinks import write_csv, write_json
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class Detection:
    """A study's clean points and ranked closest candidates, both materialized."""

    study: Study
    points: DataFrame
    top: DataFrame

    @classmethod
    def run(cls, reports: DataFrame, study: Study = DEFAULT_STUDY) -> Detection:
        """Clean parsed reports and rank the closest candidates, scanning the reports once."""
        points = stage(clean_points(reports, study, LAST_CANDIDATE_TRACK_COLUMN))
        return cls(
            study,
            points,
            top_candidates(points, study).select("encounter_rank", *CANDIDATE_COLUMNS),
        )

    @classmethod
    def run_and_count(
        cls, counted_reports: DataFrame, study: Study = DEFAULT_STUDY
    ) -> tuple[Detection, DataFrame]:
        """Run detection on reports with duplicate counts, and also return a one-row ``candidates_found`` total.

        The counting pass needs only timestamps and coordinates. It also identifies the periods with the
        closest candidates, so only points in those periods are shuffled with all their columns.
        """
        points = stage(
            clean_points(
                counted_reports, study, LAST_CANDIDATE_TRACK_COLUMN, counted=True
            )
        )
        period_counts = stage(count_candidates_by_period(points, study))
        top = top_candidates(
            stage(prune_points_for_top_candidates(points, period_counts, study)), study
        )
        candidates_found = period_counts.selectExpr(
            "coalesce(sum(candidates), 0) as candidates_found"
        )
        return (
            cls(study, points, top.select("encounter_rank", *CANDIDATE_COLUMNS)),
            candidates_found,
        )

    def closest(self) -> DataFrame:
        """Return the closest candidate, or an empty DataFrame if there is none."""
        return self.top.filter("encounter_rank = 1")

    def tracks(self, encounters: DataFrame) -> DataFrame:
        """Return both vessels' clean points around the given ranked candidates, keyed by ``encounter_rank``."""
        track_points = get_encounter_tracks(encounters, self.points, self.study)
        return expand_duplicates(
            track_points.select("encounter_rank", *TRACK_EXPORT_COLUMNS, "copies"),
            get_max_copies(self.points),
        )

    def summary(self, *totals: DataFrame) -> DataFrame:
        """Return one row with the closest encounter (nulls if none), the counts and any one-row ``totals``."""
        closest = self.closest()
        pair_points = self.points.join(
            explode_pair_vessels(closest), "mmsi", "left_semi"
        )
        encounter = with_contact_columns(
            fill_missing_names(closest, pair_points), self.study
        ).selectExpr(
            "mmsi_a",
            "name_a",
            "mmsi_b",
            "name_b",
            "collision_time",
            "collision_lat as collision_latitude",
            "collision_lon as collision_longitude",
            "distance_nm",
            "distance_meters",
            "time_delta_seconds",
            "likely_physical_collision",
        )
        return _combine_single_rows(
            encounter,
            self.points.selectExpr(
                "coalesce(sum(copies), 0) as clean_points_processed"
            ),
            self.top.selectExpr("count(*) as candidate_pairs_reported"),
            *totals,
        )

    def parameters(self, origin: Mapping[str, str] | None = None) -> Column:
        """Return a struct of any provenance fields in ``origin``, followed by the study's parameters."""
        values = {**(origin or {}), **asdict(self.study)}
        values["stationary_statuses"] = list(self.study.stationary_statuses)
        null_double = F.lit(None).cast("double")
        return F.struct(
            *(
                (null_double if value is None else F.lit(value)).alias(name)
                for name, value in values.items()
            )
        )

    def write_candidates(self, output_dir: str) -> None:
        """Overwrite ``candidates`` with a single CSV file of the ranked candidates, closest first."""
        sorted_candidates = self.top.coalesce(1).sortWithinPartitions("encounter_rank")
        write_csv(sorted_candidates.drop("encounter_rank"), f"{output_dir}/candidates")

    def write_tracks(self, output_dir: str) -> DataFrame:
        """Overwrite the ``tracks`` CSV with the closest encounter's tracks, sorted by vessel and time. Return the rows."""
        tracks = stage(self.tracks(self.closest()).drop("encounter_rank"))
        write_csv(
            tracks.orderBy("mmsi", *get_track_columns("name")), f"{output_dir}/tracks"
        )
        return tracks

    def write_map(self, output_dir: str) -> None:
        """Overwrite ``map`` with a single GeoJSON file of both tracks and the closest approach."""
        maps = build_encounter_maps(self.closest(), self.points, self.study)
        write_json(maps.select("geojson.*").coalesce(1), f"{output_dir}/map")

    def write_summary(
        self,
        output_dir: str,
        origin: Mapping[str, str] | None = None,
        *totals: DataFrame,
    ) -> DataFrame:
        """Overwrite ``summary`` with the summary and all parameters as JSON. Return the summary as written."""
        parameters = self.parameters({**(origin or {}), "output_dir": output_dir})
        summary = self.summary(*totals).withColumn("parameters", parameters)
        return write_json(summary, f"{output_dir}/summary").drop("parameters")


def _combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.selectExpr(*(f"max({name}) as {name}" for name in unioned.columns))
