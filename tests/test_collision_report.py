"""End-to-end tests for collision detection, from the CLI to the output files."""

import csv
import json
import math
from dataclasses import fields, replace
from pathlib import Path

import pytest

from closequarters.cli import main
from closequarters.operators.candidates import CANDIDATE_COLUMNS
from closequarters.operators.proximity import close_pairs
from closequarters.plans.study_runs import StudyRun, run_studies
from closequarters.queries import detection
from closequarters.sources.dataset import read_table
from closequarters.sources.sinks import write_csv
from closequarters.study import Study
from tests.comparison import sorted_column_values, group_rows, to_records
from tests.fleet import (
    ALDER,
    BIRCH,
    CEDAR,
    to_csv_lines,
    place,
    make_report,
    make_track,
    make_parsed_reports,
    write_lines,
    write_tables,
)
from tests.metrics import track_staging_shuffles


def read_part_files(folder: Path, pattern: str) -> list[str]:
    return [part.read_text(encoding="utf-8") for part in sorted(folder.glob(pattern))]


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for text in read_part_files(folder, "*.csv")
        for row in csv.DictReader(text.splitlines())
    ]


def read_json_object(folder: Path) -> dict:
    return json.loads("".join(read_part_files(folder, "*.json")))


def run_report(folder: Path, *options: str) -> int:
    """Run the report command on two daily files in which two vessels cross at midnight near a moored vessel."""
    reports = [
        *make_track(ALDER, range(-910, -60, 60), vessel_name="ALDER, II", length_m=80),
        *make_track(ALDER, range(-10, 900, 60)),
        *make_track(BIRCH, range(-895, 900, 60), place(-0.02), at_second=5, cog=90),
        make_report(CEDAR, -10, place(-10 * 10 / 3600), nav_status="Moored"),
    ]
    for day in ("24", "25"):
        lines = to_csv_lines(
            report for report in reports if report["report_time"].startswith(day)
        )
        # The last two lines are deliberately malformed.
        write_lines(folder / f"in/positions-{day}.csv", [*lines, "", "cut sho"])
    return main(
        ["report", "--input", f"{folder}/in", "--output-dir", f"{folder}/out", *options]
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("report")
    assert run_report(folder, "--top-candidates", "3") == 0
    return folder / "out"


def test_summary_contains_encounter_and_all_parameters(output):
    summary = read_json_object(output / "summary")
    parameters = summary.pop("parameters")
    assert summary == {
        "mmsi_a": ALDER,
        "name_a": "ALDER, II",
        "mmsi_b": BIRCH,
        "name_b": "Unknown",
        "collision_time": "2021-12-24T23:59:57.000Z",
        "collision_latitude": pytest.approx(55.2246),
        "collision_longitude": 14.245,
        "distance_nm": pytest.approx(0.0078, abs=1e-4),
        "distance_meters": pytest.approx(14.4, abs=0.2),
        "time_delta_seconds": 15,
        "likely_physical_collision": True,
        "clean_points_processed": 61,
        "candidate_pairs_reported": 3,
    }
    assert parameters.keys() == {
        "input",
        "output_dir",
        *(field.name for field in fields(Study)),
    }
    assert (parameters["top_candidates"], parameters["end"]) == (
        3,
        "2022-01-01T00:00:00.000Z",
    )


def test_candidates_csv_is_one_file_sorted_by_distance_and_distinguishes_empty_from_null(
    output,
):
    (text,) = read_part_files(output / "candidates", "*.csv")
    header, closest, *_ = text.splitlines()
    assert header.split(",") == list(CANDIDATE_COLUMNS)
    raw_fields = dict(zip(CANDIDATE_COLUMNS, closest.split(",")))
    assert (raw_fields["name_a"], raw_fields["length_m_a"]) == ('""', "")
    distances = [
        float(row["distance_nm"]) for row in read_csv_rows(output / "candidates")
    ]
    assert len(distances) == 3 and distances == sorted(distances)
    assert distances[0] == read_json_object(output / "summary")["distance_nm"]


def test_tracks_cover_ten_minutes_either_side_sorted_by_vessel_and_time(output):
    points = [
        (int(row["mmsi"]), row["event_time"])
        for row in read_csv_rows(output / "tracks")
    ]
    assert points == sorted(points) and len(points) == 40
    assert (points[0], points[-1]) == (
        (ALDER, "2021-12-24T23:50:50.000Z"),
        (BIRCH, "2021-12-25T00:09:05.000Z"),
    )


def test_geojson_contains_both_tracks_and_closest_approach(output):
    collection = read_json_object(output / "map")
    assert collection["type"] == "FeatureCollection"
    geometries = {
        (feature["properties"]["role"], feature["properties"]["mmsi"]): feature[
            "geometry"
        ]
        for feature in collection["features"]
    }
    assert len(geometries) == 7
    assert geometries["closest_approach", None]["coordinates"] == [
        [14.245, pytest.approx(55.2246)]
    ]
    for (mmsi,), track in group_rows(read_csv_rows(output / "tracks"), "mmsi").items():
        coordinates = [[float(row["lon"]), float(row["lat"])] for row in track]
        assert geometries["track", int(mmsi)] == {
            "type": "LineString",
            "coordinates": coordinates,
        }
        assert [
            geometries[role, int(mmsi)]["coordinates"] for role in ("start", "end")
        ] == [coordinates[:1], coordinates[-1:]]


def test_run_without_candidates_reports_error_and_clears_stale_output(
    spark, tmp_path, capsys
):
    write_lines(tmp_path / "out/candidates/part-earlier.csv", ["mmsi_a", "1"])
    write_lines(tmp_path / "out/notes.txt", ["kept"])
    assert run_report(tmp_path, "--max-candidate-distance-nm", "0.001") == 1
    assert "came within 0.001 nm" in capsys.readouterr().err
    assert (
        read_csv_rows(tmp_path / "out/candidates")
        == read_csv_rows(tmp_path / "out/tracks")
        == []
    )
    assert read_json_object(tmp_path / "out/summary")["mmsi_a"] is None
    assert (tmp_path / "out/notes.txt").exists()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_lines(tmp_path / "logbook.csv", ["kept"])
    with pytest.raises(FileExistsError, match="logbook.csv"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "logbook.csv").exists()


def test_invalid_parameter_fails_fast(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run_report(tmp_path, "--center-lat", "95")
    assert "no such center" in capsys.readouterr().err


def test_query_command_accepts_study_options(spark, tmp_path):
    reports = [
        make_report(mmsi, 0, place(north_nm, origin=(-16, 170)))
        for mmsi, north_nm in ((ALDER, 0), (BIRCH, 0.4))
    ]
    command = [
        "query",
        "encounter_episodes",
        "--data-dir",
        write_tables(tmp_path / "data", ais_reports=reports),
    ]
    study_options = [
        "--center-lat",
        "-16",
        "--center-lon",
        "170",
        "--max-candidate-distance-nm",
        "0.5",
    ]
    assert main([*command, *study_options, "--output", f"{tmp_path}/episodes"]) == 0
    assert sorted_column_values(
        spark.read.parquet(f"{tmp_path}/episodes"), "mmsi_b"
    ) == [BIRCH]


def test_unbounded_and_invalid_runs_return_rows_without_affecting_other_runs(
    spark, awkward_dir, tmp_path
):
    baseline_run = to_records(
        read_table(spark, awkward_dir, "study_runs").filter("run_id = 1")
    )[0]
    double_columns = (
        "radius_nm",
        "max_sog_knots",
        "max_jump_speed_knots",
        "max_candidate_distance_nm",
    )
    integer_columns = ("max_time_delta_seconds", "trajectory_minutes", "top_candidates")
    unbounded_run = (
        baseline_run
        | {"run_id": 2}
        | dict.fromkeys(double_columns, math.inf)
        | dict.fromkeys(integer_columns, 2**63 - 1)
    )
    runs = [
        baseline_run,
        unbounded_run,
        baseline_run | {"run_id": 3, "radius_nm": math.nan},
    ]
    # Alder's second report is a position jump and lies far outside the study area.
    reports = [
        make_report(ALDER, 0),
        make_report(ALDER, 60, (-30, 100)),
        make_report(BIRCH, 0),
        make_report(BIRCH, 90_000),
    ]
    result_df = detection.study_run_reports(
        spark, write_tables(tmp_path, ais_reports=reports, study_runs=runs)
    )
    counts_df = result_df.select(
        "run_id", "mmsi_a", "clean_points_processed", "candidates_found", "track_points"
    )
    assert sorted(counts_df.collect()) == [
        (1, ALDER, 3, 1, 2),
        (2, ALDER, 4, 4, 4),
        (3, None, 0, 0, 0),
    ]


def test_study_runs_share_one_deduplication_shuffle(spark, tmp_path, monkeypatch):
    reports = [make_report(ALDER, 120 * i) for i in range(200)]
    reports += [make_report(BIRCH, 120 * i, place(0.02 + i / 1000)) for i in range(200)]
    runs = [
        StudyRun(top_n, "short list", Study(top_candidates=top_n)) for top_n in (1, 2)
    ]
    shuffle_counts = track_staging_shuffles(monkeypatch)
    result_df = run_studies(make_parsed_reports(spark, reports), runs, str(tmp_path))
    assert sorted(
        result_df.select("candidate_pairs_reported", "candidates_found").collect()
    ) == [(1, 200), (2, 200)]
    assert sum(count for keys, count in shuffle_counts.items() if "sog" in keys) == len(
        reports
    )


def test_study_run_searches_with_detail_columns_only_near_top_candidates(
    spark, tmp_path, monkeypatch
):
    reports = [make_report(ALDER, 120 * i) for i in range(200)]
    reports += [make_report(BIRCH, 120 * i, place(0.02 + i / 1000)) for i in range(200)]
    calls = []

    def close_pairs_spy(points, *args, **kwargs):
        calls.append((points.count(), "name" in points.columns))
        return close_pairs(points, *args, **kwargs)

    monkeypatch.setattr(
        "closequarters.operators.candidates.close_pairs", close_pairs_spy
    )
    run_studies(
        make_parsed_reports(spark, reports),
        [StudyRun(1, "short list", Study(top_candidates=3))],
        str(tmp_path),
    )
    assert calls == [(400, False), (6, True)]


def test_study_run_jump_filter_treats_reports_differing_only_in_status_as_duplicates(
    spark, tmp_path
):
    # Of the two reports after the short gap, the first is dropped and its duplicate is kept.
    reports = [
        make_report(ALDER, -10),
        make_report(ALDER, 0),
        make_report(ALDER, 0, nav_status="Fishing"),
        make_report(BIRCH, 0),
    ]
    result_df = run_studies(
        make_parsed_reports(spark, reports),
        [StudyRun(1, "defaults", Study())],
        str(tmp_path),
    )
    assert result_df.select("clean_points_processed", "candidates_found").collect() == [
        (3, 2)
    ]
