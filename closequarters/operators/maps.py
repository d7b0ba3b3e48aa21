"""Convert encounters to GeoJSON (RFC 7946) for display in map viewers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.operators.cleaning import FIX_COLUMNS
from closequarters.operators.tracks import get_encounter_tracks, deduplicate_per_second
from closequarters.operators.vessels import UNKNOWN_NAME
from closequarters.study import DEFAULT_STUDY, Study


def build_encounter_maps(
    ranked_encounters: DataFrame, points: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build one FeatureCollection per ``encounter_rank`` in the ``geojson`` struct column.

    Each feature has a ``role``: 'closest_approach' for the encounter, or a vessel's 'start', 'end' and, if it
    has more than one timestamp, 'track'. Tracks keep at most one point per second to bound their size.
    """
    tracks = (
        deduplicate_per_second(
            get_encounter_tracks(ranked_encounters, points, study),
            within=["encounter_rank"],
        )
        .groupBy("encounter_rank", "mmsi")
        .agg(
            F.sort_array(F.collect_list(F.struct(*FIX_COLUMNS, "name"))).alias("fixes")
        )
        .withColumns(
            {
                "name": F.expr(
                    f"coalesce(nullif(fixes[0].name, ''), '{UNKNOWN_NAME}')"
                ),
                "line": F.expr("transform(fixes, fix -> array(fix.lon, fix.lat))"),
            }
        )
    )
    vessel_features = F.array(
        F.when(
            F.size("line") > 1,
            _build_geojson_feature("track", "LineString", F.col("line")),
        ),
        _build_geojson_feature("start", "MultiPoint", F.slice("line", 1, 1)),
        _build_geojson_feature("end", "MultiPoint", F.slice("line", -1, 1)),
    )
    midpoint = F.array(F.array("collision_lon", "collision_lat"))
    approaches = ranked_encounters.selectExpr(
        "*", "bigint(null) as mmsi", "string(null) as name"
    ).select(
        "encounter_rank",
        _build_geojson_feature("closest_approach", "MultiPoint", midpoint).alias(
            "feature"
        ),
    )
    features = F.sort_array(F.collect_list("feature")).alias("features")
    return (
        tracks.select(
            "encounter_rank",
            F.explode(F.array_compact(vessel_features)).alias("feature"),
        )
        .unionByName(approaches)
        .groupBy("encounter_rank")
        .agg(
            F.struct(F.lit("FeatureCollection").alias("type"), features).alias(
                "geojson"
            )
        )
    )


def _build_geojson_feature(
    role: str, geometry_type: str, coordinates: Column
) -> Column:
    """Build a Feature struct. Use 'MultiPoint' for single points so all coordinates share one data type."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct("mmsi", "name", F.lit(role).alias("role")).alias("properties"),
        F.struct(
            F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
    )
