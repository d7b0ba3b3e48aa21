"""Tests for reading and ingesting daily CSV files. The malformed lines are synthetic."""

from datetime import date

from closequarters.cli import main
from closequarters.plans.increments import DailyEncounters
from closequarters.plans.landing import FileLanding
from closequarters.queries import storage
from closequarters.sources.dataset import RAW_COLUMNS, TABLE_SCHEMAS
from closequarters.sources.report_files import (
    read_report_files,
    unpack_report_files,
    watch_report_files,
)
from tests.comparison import assert_same_rows, sorted_column_values, to_records, run_sql
from tests.fleet import (
    ALDER,
    BIRCH,
    SECONDS_PER_DAY,
    to_csv_lines,
    make_dataframe,
    make_report,
    write_lines,
)

FILE_NAME = "positions a+b%20.csv"
HEADER = ",".join(RAW_COLUMNS)
# Maps each input line to its expected leading fields, or to None if the line is skipped.
LINE_PARSE_CASES = {
    "a,b": ["a", "b"],
    "": None,
    "   ": None,
    ",,": [],
    ' a , B ,"",x': [" a ", " B ", None, "x"],
    '"ØRN, JR",x': ["ØRN, JR", "x"],
    'back\\slash,"c:\\,d\\",x': ["back\\slash", "c:\\,d\\", "x"],
    "a;b;c": ["a;b;c"],
    "# not a comment,x": ["# not a comment", "x"],
    ",".join(map(str, range(30))): list(map(str, range(26))),
    "\t": ["\t"],
    " \x00\x1a\x1f ": [" \x00\x1a\x1f "],
    '"say ""ahoy""",",",",': ['say "ahoy"', ",", '"'],
    "," * 600_000: [],
    '"a,b",' * 600_000: ["a,b"] * 26,
    HEADER: list(RAW_COLUMNS),
}
EXPECTED_ROWS = [
    {"file_name": FILE_NAME}
    | dict.fromkeys(RAW_COLUMNS)
    | dict(zip(RAW_COLUMNS, fields))
    for fields in LINE_PARSE_CASES.values()
    if fields is not None
]


def test_reads_every_line_except_header_and_blank_lines(spark, tmp_path):
    write_lines(tmp_path / FILE_NAME, [HEADER, *LINE_PARSE_CASES, *LINE_PARSE_CASES])
    write_lines(tmp_path / "notes.txt", ["not", "a report file"])
    assert_same_rows(read_report_files(spark, f"{tmp_path}/*.csv"), EXPECTED_ROWS * 2)


def test_skips_only_first_line_of_each_file_regardless_of_partitioning(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 400)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    row_counts = {"": 2, "   ": 3, "\t": 1, "a,report": 4, "alone": 0, "long": 300}
    for idx, (header, row_count) in enumerate(row_counts.items()):
        write_lines(
            tmp_path / f"{idx}.csv",
            [header, *(f"{idx}-{line}" for line in range(row_count))],
        )
    expected = [
        f"{idx}-{line}"
        for idx, row_count in enumerate(row_counts.values())
        for line in range(row_count)
    ]
    assert sorted_column_values(
        read_report_files(spark, str(tmp_path)), "report_time"
    ) == sorted(expected)


def test_quarantines_all_malformed_rows(spark, tmp_path):
    write_lines(tmp_path / "inbox" / FILE_NAME, ["", *LINE_PARSE_CASES])
    landing = FileLanding(spark, f"{tmp_path}/landed")
    landing.load(watch_report_files(spark, f"{tmp_path}/inbox"))
    assert_same_rows(
        landing.quarantine(), [row | {"outcome": "bad_time"} for row in EXPECTED_ROWS]
    )


def test_unpacked_part_files_yield_same_rows(spark, tmp_path):
    lines = [
        (FILE_NAME, line_no, text)
        for line_no, text in enumerate(["", *LINE_PARSE_CASES], start=1)
    ]
    unpack_report_files(
        make_dataframe(spark, reversed(lines), TABLE_SCHEMAS["ais_file_lines"]),
        f"{tmp_path}/files",
        4,
    )
    assert_same_rows(
        read_report_files(spark, f"{tmp_path}/files", in_parts=True), EXPECTED_ROWS
    )


def test_reports_round_trip_through_csv_files(spark, awkward_dir):
    # The files contain every archived report except the all-null one.
    reports = [
        row
        for row in to_records(run_sql("select * from ais_reports", awkward_dir))
        if any(row.values())
    ]
    expected = [{name: text or None for name, text in row.items()} for row in reports]
    assert_same_rows(
        storage.read_report_files(spark, awkward_dir).drop("file_name"), expected
    )


def test_ingests_files_exactly_once_across_redelivery_and_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    landing = FileLanding(spark, f"{tmp_path}/landed")
    first_file_lines = to_csv_lines(
        [
            make_report(ALDER, 0),
            make_report(ALDER, 0),
            make_report(ALDER, -1),
            make_report(ALDER, 9 * SECONDS_PER_DAY),
            make_report(12345, 0, (91, 0)),
            make_report(ALDER, 0, (91, 0)),
            make_report(12345, 0, report_time="soon"),
        ]
    )
    write_lines(input_dir / "one.csv", first_file_lines)
    landing.load(watch_report_files(spark, str(input_dir)))
    # Simulate a crash between writing a batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "landed/checkpoints/positions/commits").iterdir():
        commit_file.unlink()
    write_lines(input_dir / "one.csv", first_file_lines)
    write_lines(
        input_dir / "two.csv", to_csv_lines([make_report(BIRCH, 0, latitude="north")])
    )
    landing.load(watch_report_files(spark, str(input_dir)))

    assert {tuple(row[:6]): row.event_days for row in landing.ledger().collect()} == {
        ("one.csv", 3, 1, 1, 1, 1): [date(2021, 12, 24), date(2021, 12, 25)],
        ("two.csv", 0, 0, 0, 0, 1): [],
    }
    assert (
        landing.quarantine().filter("file_name = 'two.csv'").first().latitude == "north"
    )
    assert (tmp_path / "landed/positions/event_day=2021-12-24").is_dir()


def test_cli_ingests_files_and_incrementally_processes_complete_days(spark, tmp_path):
    reports = [
        make_report(mmsi, second) for mmsi in (ALDER, BIRCH) for second in (-600, 600)
    ]
    write_lines(tmp_path / "inbox/one.csv", to_csv_lines(reports))
    landing_dir = f"{tmp_path}/landed"
    daily_dir = f"{tmp_path}/daily"
    assert main(["land", "--input", f"{tmp_path}/inbox", "--folder", landing_dir]) == 0
    assert (
        main(
            [
                "extend",
                "--landing",
                landing_dir,
                "--through",
                "2021-12-24",
                "--folder",
                daily_dir,
            ]
        )
        == 0
    )
    assert DailyEncounters(spark, daily_dir).daily_totals().collect() == [
        (date(2021, 12, 24), 2, 1, 1, 0.0)
    ]
