"""Input tables, each stored as a Parquet file or directory ``<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

# Raw report columns, in the order they appear in report files. All are strings.
RAW_COLUMNS = (
    "report_time",
    "mobile_type",
    "mmsi",
    "latitude",
    "longitude",
    "nav_status",
    "rot",
    "sog",
    "cog",
    "heading",
    "imo",
    "callsign",
    "vessel_name",
    "ship_type",
    "cargo_type",
    "width_m",
    "length_m",
    "fix_device",
    "draught",
    "destination",
    "eta",
    "source_type",
    "size_a",
    "size_b",
    "size_c",
    "size_d",
)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
ENVELOPE_SCHEMA = "msg_id bigint, received_at timestamp, receiver string"
FEED_SCHEMA = f"{ENVELOPE_SCHEMA}, {RAW_SCHEMA}"

TABLE_SCHEMAS = {
    "ais_reports": RAW_SCHEMA,
    "ais_feed": FEED_SCHEMA,
    "ais_file_lines": "file_name string, line_no bigint, line_text string",
    "encounter_reviews": (
        "review_id bigint, mmsi_one string, mmsi_two string, case_time timestamp, verdict string"
    ),
    "harbors": (
        "harbor_id bigint, harbor_name string, center_lat double, center_lon double, "
        "radius_nm double"
    ),
    "study_runs": (
        "run_id bigint, run_name string, start_time timestamp, end_time timestamp, "
        "center_lat double, center_lon double, radius_nm double, min_sog_knots double, "
        "max_sog_knots double, max_jump_speed_knots double, min_jump_dt_seconds bigint, "
        "max_time_delta_seconds bigint, max_candidate_distance_nm double, "
        "physical_collision_distance_nm double, trajectory_minutes bigint, top_candidates bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from the data directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
