"""Infer a network of shipping lanes and junctions from transit voyages.

1. Count transit traffic on a chart grid and smooth it, so that each lane forms a density ridge.
2. Place *waypoints* along the ridges, in descending order of density and with a minimum spacing.
3. Map each voyage to its waypoint sequence. Waypoints that many vessels pass consecutively get a *link*.
4. Waypoints with three or more links are junctions, and the chains of links between them are *lanes*.

After the initial count, every step except the voyage mapping operates on cells, whose number is bounded
by the study area.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closequarters.analytics.voyages import VOYAGE_KEYS, voyage_points, voyages
from closequarters.functions.geo import chart_position, haversine_nm, chart_to_lat_lon
from closequarters.operators.components import with_connected_component
from closequarters.operators.scans import scan_groups
from closequarters.sources.workspace import stage, stage_with_ids
from closequarters.study import DEFAULT_STUDY, Study

CELL_NM = 1.0
SMOOTHING_CELLS = 5
SPACING_CELLS = 8
# A voyage must come within this radius of a waypoint to count as passing it.
CATCHMENT_RADIUS_CELLS = 0.6 * SPACING_CELLS
CELLS_PER_TILE = 256

# A transit voyage needs a minimum displacement and a minimum ratio of displacement to track length.
MIN_TRANSIT_NM = 6.0
MIN_DIRECTNESS = 0.7
# Waypoint and link thresholds are relative to the mean density and the mean passages per link, so
# that outlier routes are excluded regardless of data volume.
MIN_DENSITY_RATIO = 0.6
MIN_LINK_TRAFFIC_RATIO = 0.3

_CELL_KEYS = ["x", "y"]
_LINK_KEYS = ["from_waypoint", "to_waypoint"]


def build_lane_network(
    points: DataFrame,
    episodes: DataFrame,
    study: Study = DEFAULT_STUDY,
    min_vessels: int = 2,
) -> DataFrame:
    """Return one row per link, with its lane, traffic statistics and two endpoint waypoints.

    A waypoint's ``kind`` is 'junction', 'bend' or 'end', and ``episodes`` counts the encounters for which
    it is the nearest waypoint. ``forward_share`` is the fraction of passages from ``from_waypoint`` to
    ``to_waypoint``. Each lane is named after its lexicographically smallest link.
    """
    visits = stage(_transit_cells(points, study))
    catchments = stage(_assign_nearest_waypoints(_find_waypoints(visits)))
    links = stage_with_ids(
        _drop_shortcut_links(_build_links(visits, catchments, min_vessels)), "link_id"
    )

    endpoints = links.selectExpr(
        "link_id", "explode(array(from_waypoint, to_waypoint)) as waypoint"
    )
    degrees = endpoints.groupBy("waypoint").agg(
        F.count("*").alias("degree"),
        F.min("link_id").alias("one"),
        F.max("link_id").alias("other"),
    )
    link_components = with_connected_component(
        links, "link_id", degrees.filter("degree = 2").select("one", "other")
    )
    lane_name = F.min(F.concat_ws(" to ", *_LINK_KEYS)).over(
        Window.partitionBy("component")
    )
    network = link_components.withColumn("lane", lane_name)

    waypoints = _enrich_waypoints(degrees, catchments, episodes, study)
    for end in ("from", "to"):
        network = network.join(
            waypoints.toDF(*(f"{end}_{name}" for name in waypoints.columns)),
            f"{end}_waypoint",
        )
    return network.select(
        "lane",
        *(f"{end}_{name}" for end in ("from", "to") for name in waypoints.columns),
        haversine_nm("from_lat", "from_lon", "to_lat", "to_lon").alias("length_nm"),
        "passages",
        "vessels",
        "forward_share",
        "mean_sog",
    )


def _with_grid_cell(
    df: DataFrame, lat_col: str, lon_col: str, study: Study
) -> DataFrame:
    offsets_nm = chart_position(lat_col, lon_col, study.center_lat, study.center_lon)
    return df.withColumns(
        {
            axis: F.floor(offset / CELL_NM + 0.5)
            for axis, offset in zip(_CELL_KEYS, offsets_nm)
        }
    )


def _transit_cells(points: DataFrame, study: Study) -> DataFrame:
    """Return the cells crossed by each transit voyage, with the first report time and mean speed in each."""
    displacement_nm = haversine_nm("start_lat", "start_lon", "end_lat", "end_lon")
    is_direct = displacement_nm >= F.col("length_nm") * MIN_DIRECTNESS
    transits = voyages(points).filter(is_direct & (displacement_nm >= MIN_TRANSIT_NM))
    return (
        _with_grid_cell(voyage_points(points), "lat", "lon", study)
        .groupBy(*VOYAGE_KEYS, *_CELL_KEYS)
        .agg(
            F.min(F.unix_seconds("event_time")).alias("second"),
            F.avg("sog").alias("sog"),
        )
        .join(transits, list(VOYAGE_KEYS), "left_semi")
    )


def _explode_neighbor_cells(cells: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every cell within ``radius``, adding the squared offset as ``distance``."""
    offsets_expr = f"explode(sequence(-{radius}, {radius}))"
    return (
        cells.selectExpr("*", f"{offsets_expr} as dx")
        .selectExpr("*", f"{offsets_expr} as dy")
        .withColumns(
            {
                "x": F.expr("x + dx"),
                "y": F.expr("y + dy"),
                "distance": F.expr("dx * dx + dy * dy"),
            }
        )
        .filter(F.col("distance") <= radius**2)
    )


def _find_waypoints(visits: DataFrame) -> DataFrame:
    """Select waypoints from ridge cells: those containing the weighted centroid of the surrounding traffic."""
    cells = stage(
        _explode_neighbor_cells(visits.groupBy(_CELL_KEYS).count(), SMOOTHING_CELLS)
        .withColumn(
            "weight", F.col("count") * (SMOOTHING_CELLS**2 + 1 - F.col("distance"))
        )
        .groupBy(_CELL_KEYS)
        .agg(
            F.expr("sum(weight) as density"),
            F.expr(
                "hypot(sum(weight * dx), sum(weight * dy)) / sum(weight) as off_center"
            ),
            F.expr("bool_or(distance = 0) as is_sailed"),
        )
        .filter("is_sailed")
    )
    ridge_cells = (
        cells.filter(
            F.col("density")
            >= cells.select(F.avg("density")).scalar() * MIN_DENSITY_RATIO
        )
        .filter("off_center <= 0.5")
        .withColumn("sparseness", -F.col("density"))
    )
    return select_spaced_cells(ridge_cells).selectExpr(
        *_CELL_KEYS, "format_string('%+d%+d', x, y) as waypoint"
    )


def select_spaced_cells(ridge_cells: DataFrame) -> DataFrame:
    """Greedily select cells at least ``SPACING_CELLS`` apart, in ascending order of ``sparseness``.

    Selection runs per tile. If two selected cells are too close across a tile boundary, the sparser is dropped.
    """
    tiled = ridge_cells.withColumns(
        {
            f"tile_{axis}": F.floor(F.col(axis) / CELLS_PER_TILE + 0.5)
            for axis in _CELL_KEYS
        }
    )
    sort_cols = ["sparseness", *_CELL_KEYS]
    schema = "sparseness bigint, x bigint, y bigint"
    selected = scan_groups(
        tiled, ["tile_x", "tile_y"], sort_cols, _select_spaced_cells_in_tile, schema
    )
    ranked = stage(selected.select(*_CELL_KEYS, F.struct(sort_cols).alias("rank")))
    neighbors = _explode_neighbor_cells(ranked, SPACING_CELLS).filter(
        F.col("distance") < SPACING_CELLS**2
    )
    return ranked.join(
        neighbors.groupBy(_CELL_KEYS).agg(F.min("rank").alias("rank")),
        [*_CELL_KEYS, "rank"],
    ).drop("rank")


def _select_spaced_cells_in_tile(densest_first: Iterator[tuple]) -> Iterator[tuple]:
    selected: list[tuple] = []
    for row in densest_first:
        if all(math.dist(row[1:], cell) >= SPACING_CELLS for cell in selected):
            selected.append(row[1:])
            yield row


def _assign_nearest_waypoints(waypoints: DataFrame) -> DataFrame:
    """Assign each cell within ``SPACING_CELLS`` of any waypoint to the nearest one."""
    nearest = F.min(F.struct("distance", "waypoint")).alias("nearest")
    return (
        _explode_neighbor_cells(waypoints, SPACING_CELLS)
        .groupBy(_CELL_KEYS)
        .agg(nearest)
        .select(*_CELL_KEYS, "nearest.*")
    )


def _build_links(
    visits: DataFrame, catchments: DataFrame, min_vessels: int
) -> DataFrame:
    waypoint_visits = (
        visits.join(
            catchments.filter(F.col("distance") <= CATCHMENT_RADIUS_CELLS**2),
            _CELL_KEYS,
        )
        .groupBy(*VOYAGE_KEYS, "waypoint")
        .agg(F.avg("second").alias("second"), F.avg("sog").alias("sog"))
    )
    previous_waypoint = F.lag("waypoint").over(
        Window.partitionBy(*VOYAGE_KEYS).orderBy("second", "waypoint")
    )
    links = stage(
        waypoint_visits.withColumn("before", previous_waypoint)
        .filter("before is not null")
        .selectExpr(
            "*",
            "least(before, waypoint) as from_waypoint",
            "greatest(before, waypoint) as to_waypoint",
        )
        .groupBy(_LINK_KEYS)
        .agg(
            F.expr("count(*) as passages"),
            F.expr("count(distinct mmsi) as vessels"),
            F.expr("avg(int(before < waypoint)) as forward_share"),
            F.expr("avg(sog) as mean_sog"),
        )
    )
    mean_passages = links.select(F.avg("passages")).scalar()
    return links.filter(
        (F.col("vessels") >= min_vessels)
        & (F.col("passages") >= mean_passages * MIN_LINK_TRAFFIC_RATIO)
    )


def _drop_shortcut_links(links: DataFrame) -> DataFrame:
    """Drop the lowest-traffic link of each triangle, since it represents a shortcut rather than a lane."""
    directed_edges = links.selectExpr(
        "from_waypoint as via", "to_waypoint as tip", "passages as traffic"
    ).union(links.select("to_waypoint", "from_waypoint", "passages"))
    two_hop_paths = directed_edges.toDF("via", "one", "traffic_one").join(
        directed_edges.toDF("via", "other", "traffic_other"), "via"
    )
    is_shortcut = "from_waypoint = one and to_waypoint = other and passages < least(traffic_one, traffic_other)"
    return links.join(two_hop_paths, F.expr(is_shortcut), "left_anti")


def _enrich_waypoints(
    degrees: DataFrame, catchments: DataFrame, episodes: DataFrame, study: Study
) -> DataFrame:
    episode_counts = (
        _with_grid_cell(episodes, "collision_lat", "collision_lon", study)
        .groupBy(_CELL_KEYS)
        .count()
        .join(catchments, _CELL_KEYS)
        .groupBy("waypoint")
        .agg(F.sum("count").alias("episodes"))
    )
    lat, lon = chart_to_lat_lon(
        F.col("x") * CELL_NM, F.col("y") * CELL_NM, study.center_lat, study.center_lon
    )
    return stage(
        degrees.join(catchments.filter("distance = 0"), "waypoint")
        .join(episode_counts, "waypoint", "left")
        .select(
            "waypoint",
            F.expr(
                "case degree when 1 then 'end' when 2 then 'bend' else 'junction' end as kind"
            ),
            lat.alias("lat"),
            lon.alias("lon"),
            F.zeroifnull("episodes").alias("episodes"),
        )
    )
