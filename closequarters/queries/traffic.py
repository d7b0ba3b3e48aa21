"""Track and traffic queries that provide context for encounter analysis."""

from pyspark.sql import DataFrame, SparkSession

from closequarters.analytics import lanes, passages, similarity, traffic, voyages
from closequarters.operators import tracks
from closequarters.operators.cleaning import select_fixes
from closequarters.operators.copies import expand_duplicates
from closequarters.operators.simplify import simplify_voyages
from closequarters.queries.inputs import (
    load_clean_points,
    find_episodes_from_points,
    stage_clean_points,
    read_valid_archive,
)
from closequarters.sources.dataset import read_table
from closequarters.sources.workspace import stage
from closequarters.study import DEFAULT_STUDY, Study


def vessel_voyages(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sessionize each vessel's clean track into voyages, splitting at reporting gaps of over 30 minutes."""
    return voyages.voyages(load_clean_points(spark, data_dir, study, through="sog"))


def resampled_tracks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Resample all tracks to aligned one-minute intervals, so that vessels can be compared at the same timestamp."""
    return tracks.resample_tracks(load_clean_points(spark, data_dir, study), study)


def simplified_tracks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Simplify each voyage to the points that preserve its shape, for maps and long-term storage."""
    return simplify_voyages(
        voyages.voyage_points(stage_clean_points(spark, data_dir, study)), study
    )


def similar_voyages(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Match each voyage to another vessel's voyage on nearly the same route, for use as a baseline."""
    return similarity.find_similar_voyages(
        voyages.voyage_points(stage_clean_points(spark, data_dir, study))
    )


def vessel_stops(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find where vessels were stationary for at least ten minutes, in a harbor or at sea."""
    return voyages.stops(
        read_valid_archive(spark, data_dir, study),
        read_table(spark, data_dir, "harbors"),
        study,
    )


def harbor_route_traffic(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate passages by origin and destination harbor, with their typical length and encounters en route."""
    valid_reports = read_valid_archive(spark, data_dir, study)
    harbors = read_table(spark, data_dir, "harbors")
    harbor_passages = stage(passages.harbor_passages(valid_reports, harbors, study))
    return passages.route_traffic(
        harbor_passages,
        find_episodes_from_points(stage_clean_points(spark, data_dir, study), study),
        study,
    )


def area_visits(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each vessel's intervals inside the study area and whether its entry and exit were observed."""
    return voyages.area_visits(read_valid_archive(spark, data_dir, study), study)


def space_time_keys(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add the minute and grid cell to each clean position, as join keys for other gridded data."""
    return traffic.with_map_keys(
        expand_duplicates(stage_clean_points(spark, data_dir, study))
    )


def neighbor_keys(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count clean points in the neighborhood of each minute and grid cell that contains or borders traffic."""
    return traffic.count_neighborhood_points(load_clean_points(spark, data_dir, study))


def neighborhood_congestion(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure per-minute congestion in each occupied grid cell and its neighborhood."""
    return traffic.neighborhood_congestion(stage_clean_points(spark, data_dir, study))


def traffic_density(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate moving traffic by grid cell and direction."""
    return traffic.traffic_density(
        load_clean_points(spark, data_dir, study, through="cog")
    )


def shipping_lane_network(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the edges of the lane network derived from all voyages, with the encounters at their endpoints."""
    points = stage_clean_points(spark, data_dir, study, through="sog")
    return lanes.build_lane_network(
        points, find_episodes_from_points(select_fixes(points), study), study
    )
