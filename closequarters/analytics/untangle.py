"""Split the reports of a shared MMSI into one track per physical vessel.

1. Positions are partitioned into spatiotemporal *tiles* of half an hour each. Within a tile, each report is
   assigned to the nearby *tracklet* whose course and speed best predict its position.
2. Each tile also receives a *halo* of reports from just before and around it, which identifies the predecessor
   of each of its tracklets. Unmatched tracklet ends are then linked to reachable unmatched starts. A chain of
   tracklets is a *trip*: a period in which one vessel was tracked without a reporting gap.
3. Consecutive trips with the same call sign are merged into one *track* if the implied speed is plausible.
   If several vessels have no call sign, a trip extends a track only from the berth where that track ended.

Vessels are separated primarily by motion. Call signs only rule out matches and bridge long gaps, so
transmitters with a missing or shared call sign are still distinguished while they are at sea at the same time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.analytics.identities import find_identity_conflicts
from closequarters.functions.clock import seconds_between
from closequarters.functions.geo import (
    NM_PER_DEGREE,
    chart_position,
    is_valid_course,
    haversine_nm,
    point_distance_nm,
    velocity_knots,
)
from closequarters.operators.cleaning import FIX_COLUMNS
from closequarters.operators.components import with_connected_component
from closequarters.operators.grid import (
    self_join_by_cell,
    explode_to_cells,
    place_extents,
    point_extents,
    time_extent,
)
from closequarters.operators.scans import scan_groups
from closequarters.operators.sequences import (
    with_row_number,
    sessionize,
    with_adjacent_rows,
)
from closequarters.sources.workspace import stage, stage_with_ids
from closequarters.study import DEFAULT_STUDY, SILENCE_SECONDS, Study

TILE_SECONDS, TILE_NM = 1800, 20.0
MAX_COAST_SECONDS, HALO_NM = 600, 1.0
GRID_CELL_DEGREES = 0.02
POSITION_TOLERANCE_NM = 0.25
DRIFT_KNOTS = 3.0
MIN_MANEUVER_KNOTS = 10.0
MAX_SPEED_KNOTS = 100.0
SAME_BERTH_NM = 0.25
# Position jumps last up to three reports, so shorter trips are treated as outliers.
MIN_TRIP_POSITIONS = 4
MIN_GAP_SECONDS = 30

SENDER_KEYS = ["mmsi", "callsign"]


def split_shared_identities(
    valid_reports: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per position of each shared MMSI, with the ``track_no`` of the vessel that sent it.

    Expects valid typed reports with their raw ``callsign``. Tracks are numbered from 1 per MMSI in order of first
    appearance. ``track_no`` is null for positions that match no track, ``callsign`` is the track's call sign,
    and ``reports`` counts the position's input rows, so every report of a shared MMSI is accounted for.
    """
    positions = stage_with_ids(
        _get_shared_id_positions(valid_reports, study), "position_id"
    )
    trip_points = stage(_with_trip(positions, study))
    return (
        trip_points.drop("callsign")
        .join(_assign_trips_to_tracks(trip_points, study), "trip", "left")
        .select("mmsi", "track_no", "callsign", *FIX_COLUMNS, "sog", "cog", "reports")
    )


def replicate_to_tiles(positions: DataFrame) -> DataFrame:
    """Assign each position to the ``cell`` of its own tile and replicate it into the halos of adjacent tiles."""
    second = F.col("second")
    point = [
        *point_extents("lat", "lon", TILE_NM),
        time_extent(second, second, TILE_SECONDS),
    ]
    coast_extent = time_extent(second, second + MAX_COAST_SECONDS, TILE_SECONDS)
    box = [*place_extents("lat", "lon", HALO_NM, TILE_NM), coast_extent]
    with_home = explode_to_cells(positions, point, ["mmsi"]).select(
        *positions.columns, F.col("cell").alias("home")
    )
    return explode_to_cells(with_home, box, ["mmsi"]).withColumn(
        "is_own", F.expr("cell = home")
    )


def _get_shared_id_positions(valid_reports: DataFrame, study: Study) -> DataFrame:
    """Return the deduplicated positions of MMSIs with identity conflicts or multiple call signs.

    Aircraft are excluded because large position jumps are normal for them.
    """
    reports = stage(
        valid_reports.filter(
            "lower(coalesce(mobile_type, '')) not like '%airborne%'"
        ).select(
            "mmsi",
            *FIX_COLUMNS,
            "name",
            F.when(F.col("sog").between(0, study.max_sog_knots), F.col("sog")).alias(
                "sog"
            ),
            F.when(is_valid_course("cog"), F.col("cog")).alias("cog"),
            F.expr("nullif(nullif(upper(trim(callsign)), 'UNKNOWN'), '') as callsign"),
        )
    )
    multi_callsign = (
        reports.groupBy("mmsi")
        .agg(F.expr("min(callsign) < max(callsign) as several"))
        .filter("several")
    )
    shared_ids = (
        find_identity_conflicts(reports, study)
        .select("mmsi")
        .union(multi_callsign.select("mmsi"))
    )
    return (
        reports.join(stage(shared_ids), "mmsi", "left_semi")
        .groupBy("mmsi", *FIX_COLUMNS)
        .agg(
            *(F.min(name).alias(name) for name in ("sog", "cog", "callsign")),
            F.count("*").alias("reports"),
        )
        .withColumn("second", F.unix_seconds("event_time"))
    )


def _with_trip(positions: DataFrame, study: Study) -> DataFrame:
    assignments = scan_groups(
        replicate_to_tiles(positions),
        ["mmsi", "cell"],
        Position._fields,
        partial(follow, study),
        "position_id bigint, tracklet bigint, taken_over_from bigint",
    )
    tracked = stage(positions.join(assignments.drop("mmsi", "cell"), "position_id"))
    fix = F.struct("second", "lat", "lon", "sog", "cog", "position_id")
    attribute_aggs = (
        F.min(name).alias(name) for name in ("callsign", "taken_over_from")
    )
    tracklets = stage(
        tracked.groupBy("mmsi", "tracklet").agg(
            F.min(fix).alias("first"), F.max(fix).alias("last"), *attribute_aggs
        )
    )
    # A tracklet can be continued only from its last position, and only once, so chains never fork.
    ends = tracklets.selectExpr(
        "tracklet as earlier", "last.position_id as taken_over_from"
    )
    halo_links = stage(
        tracklets.join(ends, "taken_over_from")
        .groupBy("earlier")
        .agg(F.min("tracklet").alias("later"))
    )

    def unmatched(endpoint: str, link_col: str) -> DataFrame:
        unlinked = tracklets.join(
            halo_links.select(F.col(link_col).alias("tracklet")),
            "tracklet",
            "left_anti",
        )
        return unlinked.select(*SENDER_KEYS, "tracklet", f"{endpoint}.*")

    links = halo_links.union(
        _link_across_gaps(
            stage(unmatched("last", "earlier")), unmatched("first", "later"), study
        )
    )
    return with_connected_component(tracked, "tracklet", links).withColumnRenamed(
        "component", "trip"
    )


def _link_across_gaps(ends: DataFrame, starts: DataFrame, study: Study) -> DataFrame:
    """Link tracklet ends to starts within ``SILENCE_SECONDS``, minimizing elapsed time and dead-reckoning error."""
    knots = F.least(
        F.col("sog") + MIN_MANEUVER_KNOTS,
        F.lit(min(study.max_jump_speed_knots, MAX_SPEED_KNOTS)),
    )

    def with_limits(fixes: DataFrame, max_gap_seconds: int) -> DataFrame:
        return fixes.withColumns({"knots": knots, "wait": F.lit(max_gap_seconds)})

    second = F.col("second")
    radius = F.expr("knots * wait / 3600") + POSITION_TOLERANCE_NM / 2
    box = [
        *place_extents("lat", "lon", radius, TILE_NM),
        time_extent(second, second + F.col("wait"), TILE_SECONDS),
    ]
    pairs = self_join_by_cell(
        with_limits(starts, 0),
        box,
        "tracklet",
        ["mmsi"],
        seekers=with_limits(ends, SILENCE_SECONDS),
    )

    hours = F.expr("(second_b - second_a) / 3600")
    (east, north), velocity = chart_position(
        "lat_b", "lon_b", "lat_a", "lon_a"
    ), velocity_knots("sog_a", "cog_a")
    error_nm = F.hypot(
        east - F.zeroifnull(velocity[0] * hours),
        north - F.zeroifnull(velocity[1] * hours),
    )
    return _match_one_to_one(
        pairs.filter(
            "mmsi_a = mmsi_b and coalesce(callsign_a = callsign_b, true) and second_b - second_a <= wait_a"
        )
        .filter("(second_a, lat_a, lon_a) < (second_b, lat_b, lon_b)")
        .filter(
            haversine_nm("lat_a", "lon_a", "lat_b", "lon_b")
            <= F.col("knots_a") * hours + POSITION_TOLERANCE_NM
        )
        .select("tracklet_a", "tracklet_b", error_nm + MIN_MANEUVER_KNOTS * hours)
    )


def _assign_trips_to_tracks(trip_points: DataFrame, study: Study) -> DataFrame:
    fix = F.struct(*FIX_COLUMNS, "trip")
    trips = stage(
        trip_points.groupBy("mmsi", "trip")
        .agg(
            F.expr("coalesce(min(callsign), '') as callsign"),
            F.min(fix).alias("first"),
            F.max(fix).alias("last"),
            F.count("*").alias("positions"),
        )
        .filter(F.col("positions") >= MIN_TRIP_POSITIONS)
    )
    gap_seconds = seconds_between("end.event_time", "start.event_time")
    distance = haversine_nm("end.lat", "end.lon", "start.lat", "start.lon")
    berth_pairs = _pair_consecutive_trips_by_berth(trips).filter(
        distance <= SAME_BERTH_NM
    )
    links = _match_one_to_one(
        _pair_consecutive_trips_by_sender(trips)
        .withColumn("rank", F.lit(0))
        .union(berth_pairs.withColumn("rank", F.lit(1)))
        .filter(
            (gap_seconds > 0)
            & (distance <= gap_seconds / 3600 * study.max_jump_speed_knots)
        )
        .select("end.trip", "start.trip", F.struct("rank", gap_seconds))
    )
    linked_trips = stage(with_connected_component(trips, "trip", links))
    track_starts = (
        linked_trips.groupBy("mmsi", "component")
        .agg(F.min("first").alias("first"))
        .select("*", "first.*")
    )
    tracks = with_row_number(track_starts, ["mmsi"], FIX_COLUMNS, "track_no").select(
        "component", "track_no"
    )
    return linked_trips.join(tracks, "component").selectExpr(
        "trip", "track_no", "nullif(callsign, '') as callsign"
    )


def _pair_consecutive_trips_by_sender(trips: DataFrame) -> DataFrame:
    """Return the ``end`` fix before and the ``start`` fix after each reporting gap of a call sign.

    An MMSI's trips without a call sign are also treated as one sender's, unless any of them overlap in time.
    """
    span = ("first.event_time", "last.event_time")
    measures = {
        "first": (F.min, "first"),
        "last": (F.max, "last"),
        "sailed": (F.sum, seconds_between(*span)),
    }
    sessions = stage(sessionize(trips, SENDER_KEYS, MIN_GAP_SECONDS, measures, *span))
    overlapping = sessions.filter("callsign = ''").filter(
        F.col("sailed") > seconds_between("start_time", "end_time")
    )
    single_vessel_sessions = sessions.join(
        overlapping.select(SENDER_KEYS).distinct(), SENDER_KEYS, "left_anti"
    )
    paired = with_adjacent_rows(
        single_vessel_sessions, SENDER_KEYS, ["start_time"], ["last"]
    )
    return paired.selectExpr("previous.last as end", "first as start")


def _pair_consecutive_trips_by_berth(trips: DataFrame) -> DataFrame:
    """Pair each trip ``end`` with a nearby ``start`` if that is the sender's next event in the same grid cell."""
    events = trips.selectExpr(
        *SENDER_KEYS, "posexplode(array(first, last)) as (ends, fix)"
    ).select("*", "fix.*")
    gridded = explode_to_cells(
        events,
        place_extents("lat", "lon", SAME_BERTH_NM / 2, SAME_BERTH_NM),
        SENDER_KEYS,
    )
    paired = with_adjacent_rows(
        gridded, [*SENDER_KEYS, "cell"], ["event_time", "trip", "ends"], ["fix", "ends"]
    )
    return paired.filter("previous.ends > ends").selectExpr(
        "previous.fix as end", "fix as start"
    )


def _match_one_to_one(candidates: DataFrame) -> DataFrame:
    """Given (earlier id, later id, cost) rows, keep the lowest-cost row per earlier id, then per later id."""
    matches = candidates.toDF("earlier", "later", "cost")
    for group_key in ("earlier", "later"):
        best_match = F.min(F.struct("cost", "earlier", "later")).alias("cheapest")
        matches = matches.groupBy(group_key).agg(best_match).select("cheapest.*")
    return matches.drop("cost")


class Position(NamedTuple):
    second: int
    lat: float
    lon: float
    sog: float | None
    cog: float | None
    callsign: str | None
    position_id: int
    is_own: bool


@dataclass(eq=False)
class _Tracklet:
    last: Position
    callsign: str | None = None
    first_own_position: int | None = None


def follow(study: Study, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Run nearest-neighbor tracking over one tile's time-ordered positions, including its halo.

    For each position the tile owns, yields its id, its tracklet id and the id of its halo predecessor, if any.
    Active tracklets are indexed by grid cell, so a position is compared only with those in its own and adjacent cells.
    """
    tracklets_by_cell: dict[tuple, list[_Tracklet]] = {}
    for position in map(Position._make, rows):
        tracklet = _Tracklet(position)
        min_error_nm = math.inf
        lat_cell, lon_cell = own_cell = _grid_cell(position)
        for cell in product(
            range(lat_cell - 1, lat_cell + 2), range(lon_cell - 1, lon_cell + 2)
        ):
            # A cell's tracklets are ordered by last position time, so expired ones are at the front.
            candidates = tracklets_by_cell.get(cell, ())
            while (
                candidates
                and position.second - candidates[0].last.second > MAX_COAST_SECONDS
            ):
                del candidates[0]
            for candidate in candidates:
                if (error_nm := _miss_nm(study, candidate, position)) < min_error_nm:
                    tracklet, min_error_nm = candidate, error_nm
        if min_error_nm < math.inf:
            tracklets_by_cell[_grid_cell(tracklet.last)].remove(tracklet)
        if position.is_own:
            if tracklet.first_own_position is None or not tracklet.last.is_own:
                tracklet.first_own_position = position.position_id
            halo_predecessor_id = (
                None if tracklet.last.is_own else tracklet.last.position_id
            )
            yield position.position_id, tracklet.first_own_position, halo_predecessor_id
        tracklet.last, tracklet.callsign = (
            position,
            tracklet.callsign or position.callsign,
        )
        tracklets_by_cell.setdefault(own_cell, []).append(tracklet)


def _grid_cell(position: Position) -> tuple[int, int]:
    return math.floor(position.lat / GRID_CELL_DEGREES), math.floor(
        position.lon / GRID_CELL_DEGREES
    )


def _miss_nm(study: Study, tracklet: _Tracklet, position: Position) -> float:
    """Return the distance from a position to a tracklet's dead-reckoning prediction.

    Returns infinity if the call signs conflict or the distance exceeds the tolerance.
    """
    last = tracklet.last
    if (
        tracklet.callsign
        and position.callsign
        and tracklet.callsign != position.callsign
    ):
        return math.inf
    hours = (position.second - last.second) / 3600
    lat = last.lat
    lon = last.lon
    if last.sog is not None and last.cog is not None:
        knots = min(last.sog, study.max_jump_speed_knots - DRIFT_KNOTS)
        distance_degrees = knots * hours / NM_PER_DEGREE
        course = math.radians(last.cog)
        lon += distance_degrees * math.sin(course) / math.cos(math.radians(lat))
        lat = min(max(lat + distance_degrees * math.cos(course), -90), 90)
    error_nm = point_distance_nm(lat, lon, position.lat, position.lon)
    return (
        error_nm
        if error_nm <= POSITION_TOLERANCE_NM + DRIFT_KNOTS * hours
        else math.inf
    )
