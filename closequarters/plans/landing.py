"""Ingest daily report files exactly once into a typed position table, and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.functions.clock import utc_day
from closequarters.functions.columns import first_failed_check
from closequarters.operators.filters import has_position, has_vessel_id, in_period
from closequarters.operators.parsing import REPORT_SCHEMA, parse_reports
from closequarters.sources.dataset import RAW_COLUMNS, RAW_SCHEMA
from closequarters.sources.sinks import read_or_empty
from closequarters.study import DEFAULT_STUDY, Study

LANDED = "landed"


class FileLanding:
    """The ``positions`` table, partitioned by event day, and the ``quarantine`` table in a folder.

    Each is the sink of its own file stream. Spark logs each stream's processed input files and committed
    output files, so an interruption or a redelivered file causes no data loss or duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._study = study

    def load(self, raw_stream: DataFrame) -> None:
        """Ingest unprocessed files from a ``watch_report_files`` stream, blocking until they are written."""
        with_raw = raw_stream.withColumn("raw", F.struct(*RAW_COLUMNS))
        with_outcome = parse_reports(with_raw, keep=["file_name", "raw"]).withColumn(
            "outcome", first_failed_check(self._tests(), LANDED)
        )
        is_landed = F.col("outcome") == LANDED
        # Each file mostly covers a single day, so no shuffle is needed before the partitioned write.
        landed = (
            with_outcome.filter(is_landed)
            .drop("raw", "outcome")
            .withColumn("event_day", utc_day("event_time"))
        )
        writers = {
            "positions": landed.writeStream.partitionBy("event_day"),
            "quarantine": with_outcome.filter(~is_landed)
            .select("file_name", "raw.*", "outcome")
            .writeStream,
        }
        queries = [
            writer.trigger(availableNow=True).start(
                f"{self._folder}/{table}",
                "parquet",
                checkpointLocation=f"{self._folder}/checkpoints/{table}",
            )
            for table, writer in writers.items()
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def positions(self) -> DataFrame:
        """Return the landed reports. Any detection can use them as input, with its filters pushed down to the scan."""
        schema = f"file_name string, {REPORT_SCHEMA}, event_day date"
        return read_or_empty(self._spark, f"{self._folder}/positions", schema)

    def quarantine(self) -> DataFrame:
        """Return the rejected raw rows, each with the first validation check it failed."""
        schema = f"file_name string, {RAW_SCHEMA}, outcome string"
        return read_or_empty(self._spark, f"{self._folder}/quarantine", schema)

    def ledger(self) -> DataFrame:
        """Return each file's stored row counts by outcome and the event days of its landed rows."""
        landed = self.positions().select(
            "file_name", F.lit(LANDED).alias("outcome"), "event_day"
        )
        outcomes = landed.unionByName(
            self.quarantine().select("file_name", "outcome"), allowMissingColumns=True
        )
        counts = [
            F.expr(f"sum(if(outcome = '{name}', count, 0)) as {name}")
            for name in (LANDED, *self._tests())
        ]
        return (
            outcomes.groupBy(outcomes.columns)
            .count()
            .groupBy("file_name")
            .agg(*counts, F.sort_array(F.collect_list("event_day")).alias("event_days"))
        )

    def _tests(self) -> dict[str, Column]:
        return {
            "bad_time": F.isnotnull("event_time"),
            "outside_period": in_period(self._study),
            "bad_mmsi": has_vessel_id(),
            "bad_position": has_position(),
        }
