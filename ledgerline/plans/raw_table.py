"""The raw table: its rows as landed, with what staging found.

It starts from a read-only table. Landing adds rows and staging adds outcomes, both in batches. From time to time the
outcomes are merged: handled rows rarely change again and are written once, as a segment; the rows
that are still open are written anew. Repairs of failed rows are kept beside the segments and applied when they are
read. Settled rows can move to an archive by topic and day, which ``current`` still reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import staging
from ledgerline.operators.validate import pending
from ledgerline.sources.commits import CommitLog
from ledgerline.sources.tables import RAW_SCHEMA, conform
from ledgerline.streaming.batches import BatchLog, OvertakenError
from ledgerline.streaming.staging import OutcomeLog

_ARCHIVE_FOLDERS = [T.StructField("archive_topic", T.StringType()), T.StructField("archive_day", T.DateType())]


class RawTable:
    def __init__(self, spark: SparkSession, base_path: str, root: str):
        self.spark = spark
        self.base_path = base_path
        self.root = root
        self.landed = BatchLog(spark, f"{root}/raw_landed")
        self.outcomes = OutcomeLog(spark, f"{root}/outcomes")
        # What was merged: entries of both logs up to a number, the open rows then, the settled segments with their sizes,
        # the repairs, and the archive's folders. Once there is an archive, the segments also hold the settled rows of the base.
        self.merges = CommitLog(spark, f"{root}/raw_merged/_commits")

    def base(self) -> DataFrame:
        return conform(self.spark.read.parquet(self.base_path), RAW_SCHEMA)

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], RAW_SCHEMA)

    def landed_rows(self, after: int = 0) -> DataFrame:
        """Rows that landing added after an entry of its log."""
        return self._rows([self.landed.folder(entry) for _, entry in self.landed.since(after)])

    def _unmerged(self) -> tuple[int, dict, list, list]:
        """The last merge, and the entries since then. Outcomes first: their rows have landed by then."""
        number, merged = self.merges.last()
        outcomes = self.outcomes.since(merged.get("outcomes", 0))
        return number, merged, outcomes, self.landed.since(merged.get("landed", 0))

    def _open(self, merged: dict, landed: list) -> list[DataFrame]:
        """Rows that were open when the outcomes were last merged, in pieces with rising ids."""
        is_open = F.col("processing_status").eqNullSafe("NEW")
        first = self._rows([f"{self.root}/{merged['open']}"]) if "open" in merged else self.base().where(is_open)
        return [first, *[self._rows([self.landed.folder(entry)]) for _, entry in landed]]

    def _all_open(self, merged: dict, landed: list) -> DataFrame:
        first = self._open(merged, [])[0]
        return first.unionByName(self._rows([self.landed.folder(entry) for _, entry in landed])) if landed else first

    def _first_outcomes(self, outcomes: list) -> DataFrame | None:
        """Outcomes of rows that were open until then, not those of repairs."""
        return self.outcomes.read([(number, entry) for number, entry in outcomes if "repairs" not in entry])

    def _settled(self, merged: dict) -> DataFrame:
        """Settled rows outside the archive, without repairs."""
        rows = self._rows([f"{self.root}/{path}" for path, _ in merged.get("settled", [])])
        return rows if "archive" in merged else self.base().where(~F.col("processing_status").eqNullSafe("NEW")).unionByName(rows)

    @staticmethod
    def _repairs(merged: dict, outcomes: list) -> list[str]:
        return [*merged.get("repairs", []), *[entry["repairs"] for _, entry in outcomes if "repairs" in entry]]

    def _repaired(self, rows: DataFrame, merged: dict, outcomes: list) -> DataFrame:
        paths = [f"{self.root}/{path}" for path in self._repairs(merged, outcomes)]
        return staging.with_outcomes(rows, self.spark.read.parquet(*paths)) if paths else rows

    def kept(self) -> DataFrame:
        """The rows outside the archive, with the outcome of those that were handled."""
        _, merged, outcomes, landed = self._unmerged()
        log, waiting = self._first_outcomes(outcomes), self._all_open(merged, landed)
        settled = self._repaired(self._settled(merged), merged, outcomes)
        return settled.unionByName(waiting if log is None else staging.with_outcomes(waiting, log))

    def archived(self) -> DataFrame:
        """The archived rows. The folders are named by topic and day of receipt, so filters on ``archive_topic`` and
        ``archive_day`` skip the others."""
        _, merged, outcomes, _ = self._unmerged()
        schema, rows = T.StructType([*RAW_SCHEMA.fields, *_ARCHIVE_FOLDERS]), None
        for path in merged.get("archive", []):
            part = self.spark.read.schema(schema).parquet(f"{self.root}/{path}")
            rows = part if rows is None else rows.unionByName(part)
        return self.spark.createDataFrame([], schema) if rows is None else self._repaired(rows, merged, outcomes)

    def current(self) -> DataFrame:
        """Every row, archived or not, with the outcome of those that were handled."""
        rows = self.kept()
        return rows.unionByName(self.archived().select(*RAW_SCHEMA.names)) if self.merges.last()[1].get("archive") else rows

    def archive(self, days: int = 7) -> None:
        """Move rows that were processed or failed into the archive when they are over ``days`` days older than the newest row.

        Archive and remaining rows are both written before one entry makes them count together, so a run that stops
        earlier changes nothing. Landing and staging go on as before: they know landed positions and handled
        events from their own logs.
        """
        self.merge()
        number, merged, outcomes, _ = self._unmerged()
        newest = self.kept().agg(F.max("received_at").cast("timestamp_ntz")).collect()[0][0]
        if newest is None:
            return
        before = F.lit(newest - dt.timedelta(days=days)).cast("timestamp")
        is_old = F.coalesce(F.col("processing_status").isin("PROCESSED", "ERROR") & (F.col("received_at") < before), F.lit(False))
        settled, name = self._settled(merged), f"raw_merged/{number + 1}-{uuid.uuid4().hex}"
        old = settled.where(is_old)
        if old.isEmpty():
            return
        folders = {"archive_topic": F.col("kafka_topic"), "archive_day": F.to_date("received_at")}
        # Ranges split a busy topic's day over several tasks, and still leave few files in each folder.
        old.withColumns(folders).repartitionByRange(*folders, "id").write.partitionBy(*folders).parquet(f"{self.root}/{name}/archive")
        settled.where(~is_old).write.parquet(f"{self.root}/{name}/settled")
        size = self._rows([f"{self.root}/{name}/settled"]).count()
        entry = {
            **merged, "outcomes": outcomes[-1][0] if outcomes else merged.get("outcomes", 0), "repairs": self._repairs(merged, outcomes),
            "settled": [[f"{name}/settled", size]], "archive": [*merged.get("archive", []), f"{name}/archive"],
        }
        if not self.merges.append(entry, number):
            raise OvertakenError("the raw table was merged by another run meanwhile")

    def waiting(self) -> DataFrame:
        """Rows that no staging run has handled yet; settled rows are not read."""
        _, merged, outcomes, landed = self._unmerged()
        log, waiting = self._first_outcomes(outcomes), self._all_open(merged, landed)
        return waiting if log is None else waiting.join(log.select("id"), "id", "left_anti")

    def oldest(self, size: int) -> DataFrame:
        """The ``size`` waiting rows with the smallest ids.

        Later pieces hold higher ids only, so no more pieces are read than it takes. Ids up to the entry's
        ``below`` were all handled by earlier claims, which lets the scan skip them.
        """
        _, merged, outcomes, landed = self._unmerged()
        log, below = self._first_outcomes(outcomes), self.outcomes.last()[1].get("below", -1)
        found = None
        for piece in self._open(merged, landed):
            rows = pending(piece.where(F.col("id") > below))
            if log is not None:
                rows = rows.join(log.where(F.col("id") > below).select("id"), "id", "left_anti")
            found = rows if found is None else found.unionByName(rows)
            if found.limit(size).count() == size:
                break
        return found.orderBy("id").limit(size)

    def unmerged(self) -> list[str]:
        """Names of the outcome batches with events that the next merge will cover."""
        return [str(number) for number, entry in self._unmerged()[2] if entry["rows"] and "repairs" not in entry]

    def merge(self) -> tuple[int, int]:
        """Merge the outcomes; returns the numbers of rows changed and of rows written.

        A new segment takes in the ones before it while they are less than twice its size. So each row is written
        again a few times at most, and the number of segments grows with the logarithm of the table's size.
        """
        number, merged, outcomes, landed = self._unmerged()
        log = self._first_outcomes(outcomes)
        if log is None:
            return 0, 0
        changed = sum(entry["rows"] for _, entry in outcomes if "repairs" not in entry)
        segments, size, taken = list(merged.get("settled", [])), changed, []
        while segments and segments[-1][1] < 2 * size:
            taken.append(segments.pop())
            size += taken[-1][1]
        name, waiting = f"raw_merged/{number + 1}-{uuid.uuid4().hex}", self._all_open(merged, landed)
        handled = staging.with_outcomes(waiting.join(log.select("id"), "id", "left_semi"), log)
        handled.unionByName(self._rows([f"{self.root}/{path}" for path, _ in taken])).write.parquet(f"{self.root}/{name}/settled")
        waiting.join(log.select("id"), "id", "left_anti").write.parquet(f"{self.root}/{name}/open")
        entry = {
            **merged, "repairs": self._repairs(merged, outcomes), "outcomes": outcomes[-1][0], "landed": landed[-1][0] if landed else merged.get("landed", 0),
            "open": f"{name}/open", "settled": [*segments, [f"{name}/settled", size]],
        }
        if not self.merges.append(entry, number):
            raise OvertakenError("the raw table was merged by another run meanwhile")
        return changed, size + self._rows([f"{self.root}/{name}/open"]).count()
