"""Connected-component analysis of encounters: contact groups, multi-vessel incidents and hotspot regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.analytics.encounters import EPISODE_KEYS
from closequarters.functions.geo import earth_centered_nm, haversine_nm, map_cell
from closequarters.operators.components import with_connected_component, with_region
from closequarters.operators.grid import self_join_by_cell, place_extents, time_extent
from closequarters.operators.pairs import PAIR_KEYS, explode_pair_vessels
from closequarters.operators.proximity import CELL_SIZE_FACTOR
from closequarters.sources.workspace import stage, stage_with_ids

INCIDENT_BUCKET_SECONDS = 600


def contact_groups(contacts: DataFrame) -> DataFrame:
    """Assign each vessel with a contact to its connected component in the contact graph."""
    edges = stage(contacts.select(*PAIR_KEYS).distinct())
    vessels = (
        explode_pair_vessels(edges).groupBy("mmsi").agg(F.count("*").alias("partners"))
    )
    members = stage(with_connected_component(vessels, "mmsi", edges))
    groups = members.groupBy("component").agg(
        F.min("mmsi").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").select(
        "mmsi", "group_id", "group_size", "partners"
    )


def multi_vessel_incidents(
    episodes: DataFrame, radius_nm: float = 1.0, min_vessels: int = 3
) -> DataFrame:
    """Group episodes into incidents involving at least ``min_vessels`` vessels.

    An incident is a connected component of episodes, where two episodes are linked if they share a vessel,
    overlap in time and are within ``radius_nm`` of each other.
    """
    episode_details = episodes.select(
        *EPISODE_KEYS, "end_time", "collision_lat", "collision_lon", "distance_nm"
    )
    nodes = stage_with_ids(episode_details, "episode_id")
    members = with_connected_component(
        nodes, "episode_id", _link_concurrent_episodes(nodes, radius_nm)
    )
    return (
        explode_pair_vessels(members)
        .groupBy("component", "mmsi")
        .agg(
            F.expr("min(struct(start_time, mmsi_a, mmsi_b)) as first"),
            F.expr("max(end_time) as end_time"),
            F.expr("count_if(mmsi = mmsi_a) as episodes"),
            F.expr("min(distance_nm) as distance_nm"),
        )
        .groupBy("component")
        .agg(
            F.expr("min(first) as first"),
            F.expr("max(end_time) as end_time"),
            F.expr("sum(episodes) as episodes"),
            F.expr("sort_array(collect_list(mmsi)) as vessels"),
            F.expr("min(distance_nm) as min_distance_nm"),
        )
        .filter(F.size("vessels") >= min_vessels)
        .select("first.*", "end_time", "episodes", "vessels", "min_distance_nm")
    )


def _link_concurrent_episodes(episodes: DataFrame, radius_nm: float) -> DataFrame:
    """Build enough edges to connect all nearby episodes that share a vessel and overlap in time.

    Linking all pairs would be quadratic per vessel in dense traffic. Instead, each episode is linked to its
    local cluster (``huddle``), and two clusters are linked if any of their episodes are close.
    """
    intervals = explode_pair_vessels(episodes).selectExpr(
        "episode_id",
        "mmsi",
        "start_time",
        "end_time",
        "collision_lat as lat",
        "collision_lon as lon",
    )
    intervals = stage(_with_local_cluster(intervals, radius_nm))
    bounding_box = [
        *place_extents("lat", "lon", radius_nm / 2, CELL_SIZE_FACTOR * radius_nm),
        time_extent(
            F.unix_seconds("start_time"),
            F.unix_seconds("end_time"),
            INCIDENT_BUCKET_SECONDS,
        ),
    ]
    return (
        self_join_by_cell(intervals, bounding_box, owner="huddle", same=["mmsi"])
        .filter("start_time_a <= end_time_b and start_time_b <= end_time_a")
        .filter(haversine_nm("lat_a", "lon_a", "lat_b", "lon_b") <= radius_nm)
        .select("huddle_a", "huddle_b")
        .union(intervals.select("episode_id", "huddle"))
    )


def _with_local_cluster(intervals: DataFrame, radius_nm: float) -> DataFrame:
    """Cluster overlapping episodes per vessel and 3D grid cell, adding each cluster's first ID as ``huddle``.

    Cells are small enough that any two points in the same cell are within ``radius_nm``.
    """
    cell_coords = [
        F.floor(axis / (radius_nm / 2)) for axis in earth_centered_nm("lat", "lon")
    ]
    window = Window.partitionBy("mmsi", "cube").orderBy("start_time", "episode_id")
    previous_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("cube", F.array(cell_coords))
        .withColumn(
            "opener",
            F.when(F.col("start_time") <= previous_max_end, None).otherwise(
                F.col("episode_id")
            ),
        )
        .select(
            *intervals.columns,
            F.last("opener", ignorenulls=True).over(window).alias("huddle")
        )
    )


def hotspot_regions(episodes: DataFrame) -> DataFrame:
    """Group map cells with at least the mean episode count into regions of adjacent cells."""
    cells = stage(
        episodes.groupBy(map_cell("collision_lat", "collision_lon")).agg(
            F.count("*").alias("episodes")
        )
    )
    members = stage(
        with_region(
            cells.filter(F.col("episodes") >= cells.select(F.avg("episodes")).scalar())
        )
    )
    regions = members.groupBy("region").agg(
        F.expr(
            "min(struct(lat_cell as region_lat_cell, lon_cell as region_lon_cell)) as least"
        ),
        F.expr("count(*) as region_cells"),
        F.expr("sum(episodes) as region_episodes"),
    )
    return members.join(regions, "region").select(
        "lat_cell", "lon_cell", "episodes", "least.*", "region_cells", "region_episodes"
    )
