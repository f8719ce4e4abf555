"""A store of broker feed files that can arrive in any order.

A transaction's id is its line's number over all feed files in order of their names. A file that arrives late
moves the numbers of all files after it, so the store keeps no ids. It keeps every line with its file and
position, and beside them an index with the number of lines of each file. Ids are worked out from the index when
the transactions are read, and are therefore right whatever has arrived, in whatever order or parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.operators import extract
from tokendesk.sources import sinks
from tokendesk.sources.schemas import NORMALIZED_COLUMNS
from tokendesk.sources.tables import Tables, job_dir, read_or_empty

FIELDS = ", ".join(f"{name} string" for name in extract.EXTRACTED_FIELDS)
LINES = (
    f"feed_file string, line_no long, matched boolean, confidence double, {FIELDS}, line string, "
    "received_at timestamp_ntz, late int, delivery string"
)
FILES = "feed_file string, rows long, late int, delivery string"
# A late file comes after a regular one of the same name.
FILE_ORDER = ("feed_file", "late")


class FeedStore:
    """Feed files below ``root``, by delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _replace(self, rows: DataFrame, table: str) -> None:
        """Write deliveries; whatever an earlier try left of the same ones is replaced."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("late", "delivery").parquet(f"{self.root}/{table}")

    def _take_in(self, lines: DataFrame, late: int, delivery: Column) -> None:
        extracted = extract.extract_confirmations(lines).withColumns({"late": F.lit(late), "delivery": delivery})
        exception = F.when(~F.col("matched"), F.col("line")).alias("line")
        names = [name.split()[0] for name in LINES.split(", ")]
        self._replace(extracted.select(*[exception if name == "line" else name for name in names]), "lines")
        # The index comes last: lines without an entry there do not count as arrived.
        written = lines.withColumns({"late": F.lit(late), "delivery": delivery})
        self._replace(written.groupBy("feed_file", "late", "delivery").agg(F.count(F.lit(1)).alias("rows")), "files")

    def add(self, lines: DataFrame, delivery: str) -> None:
        """Take in whole files or parts of files; the same ``delivery`` again replaces itself."""
        self._take_in(lines, 0, F.lit(delivery))

    def add_late(self, lines: DataFrame) -> None:
        """Take in whole files that arrive after files whose names sort later; each replaces itself."""
        self._take_in(lines, 1, F.col("feed_file"))

    def _offsets(self, files: DataFrame) -> DataFrame:
        return extract.file_offsets(files.groupBy(*FILE_ORDER).agg(F.sum("rows").alias("rows")), FILE_ORDER)

    def _arrived(self) -> tuple[DataFrame, DataFrame]:
        files = read_or_empty(self.spark, f"{self.root}/files", FILES)
        lines = read_or_empty(self.spark, f"{self.root}/lines", LINES)
        return files, lines.join(files.select("feed_file", "late", "delivery"), ["feed_file", "late", "delivery"], "left_semi")

    def transactions(self) -> DataFrame:
        """All matched lines as normalized transactions under their present ids."""
        files, lines = self._arrived()
        return lines.where("matched").join(self._offsets(files), list(FILE_ORDER)).select(*extract.transaction_columns(F.col("_offset")))

    def renumbered(self) -> DataFrame:
        """``transactions`` with each line's place, and its id from before any late file came."""
        files, lines = self._arrived()
        before = self._offsets(files.where("late = 0")).withColumnRenamed("_offset", "_previous")
        offsets = self._offsets(files).join(before, list(FILE_ORDER), "left")
        previous = F.when(F.col("_previous").isNotNull(), extract.confirmation_id(F.col("_previous"))).alias("previous_event_id")
        placed = lines.where("matched").join(offsets, list(FILE_ORDER))
        return placed.select("feed_file", "line_no", previous, *extract.transaction_columns(F.col("_offset")))

    def exceptions(self) -> DataFrame:
        """The non-blank lines that no layout matches."""
        return extract.extraction_exceptions(self._arrived()[1])


def publish(store: FeedStore, late_lines: DataFrame) -> DataFrame:
    """Take in late files, then publish every transaction under its new id and the lines that match no layout.

    Both tables are replaced as a whole, so no transaction stays under an old id.
    """
    store.add_late(late_lines)
    sinks.write_parquet(store.renumbered(), f"{store.root}/transactions")
    sinks.write_parquet(store.exceptions(), f"{store.root}/exceptions")
    return store.spark.read.parquet(f"{store.root}/transactions")


def broker_feed_late_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber the published broker transactions after late feed files, and show how each id changed."""
    tables, store = Tables(spark, tables_dir), FeedStore(spark, job_dir(spark, "broker_feed_late_file", tables_dir))
    store.add(tables.confirmation_lines, "regular")
    return publish(store, tables.late_confirmation_lines).select("feed_file", "line_no", "previous_event_id", *NORMALIZED_COLUMNS)
