"""The staging stream: pending raw events -> outcome log -> stage tables and raw status.

Each micro-batch validates its NEW raw rows and writes their outcomes (status,
first error, run time and typed stage columns) as one batch of the outcome log. The batch's entry
commits its stage changes and raw outcomes together; a batch that stopped before it is done
again, and what it wrote is never read. Stage tables and raw statuses are derived from
the outcome log (``PipelineState``), where the highest raw id of an id wins whatever the micro-batch split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import staging
from ledgerline.operators.validate import pending
from ledgerline.specs import SPECS, EntitySpec
from ledgerline.streaming.batches import BatchLog, start_batches


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class OutcomeLog(BatchLog):
    """Outcomes of staging by batch.

    An entry names its batch's folder, its number of ``rows`` and the range of their ``ids``; several entries may share a
    folder, each with a range of its own. ``claimed`` is the range of ids that runs outside the stream have handled.
    The entry of a repair also names the folder of the ``repairs``: new headers and outcomes of events that had failed.
    """

    def read(self, entries: list[tuple[int, dict]]) -> DataFrame | None:
        """Outcomes of some consecutive entries; None when they handled nothing."""
        ranges: dict[str, tuple[int, int]] = {}
        for _, entry in entries:
            if entry["rows"]:
                (low, high), folder = entry["ids"], self.folder(entry)
                known = ranges.get(folder, (low, high))
                ranges[folder] = min(low, known[0]), max(high, known[1])
        if not ranges:
            return None
        shared = {self.folder(e) for _, e in entries if e.get("shared")}
        whole = [f for f in ranges if f not in shared]
        frames = [self.spark.read.parquet(*whole)] if whole else []
        frames += [self.spark.read.parquet(f).where(F.col("id").between(*ranges[f])) for f in ranges if f in shared]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


class StagingJob:
    def __init__(self, spark: SparkSession, outcomes_path: str, specs: tuple[EntitySpec, ...] = SPECS):
        self.spark = spark
        self.specs = specs
        self.log = OutcomeLog(spark, outcomes_path)
        self.stream = ""

    def process_batch(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Write the outcomes of the micro-batch's pending rows, stamped with this run's time.

        Rows that a run outside the stream handled (a scheduled claim, for instance) are
        skipped: an outcome is final.
        """
        number, last = self.log.last()
        if self.log.is_done(last, self.stream, batch_id):
            return
        rows, claimed = pending(raw_batch), last.get("claimed")
        n, low, high = rows.agg(F.count("*"), F.min("id"), F.max("id")).collect()[0]
        if n and claimed and low <= claimed[1] and claimed[0] <= high:
            done = self.log.read(self.log.since())
            rows = rows.join(done.where(F.col("id").between(low, high)).select("id"), "id", "left_anti")
            n, low, high = rows.agg(F.count("*"), F.min("id"), F.max("id")).collect()[0]
        self.commit(staging.outcomes(rows, _now(), self.specs).sortWithinPartitions("id"), number, {
            "streams": {**last.get("streams", {}), self.stream: batch_id}, "claimed": claimed, "rows": n, "ids": [low, high],
        })

    def commit(self, rows: DataFrame, after: int, entry: dict) -> None:
        """Write a batch's outcomes and add its entry."""
        self.log.add({**entry, **self.log.write(rows, str(after + 1))}, after)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        self.stream = checkpoint
        return start_batches(stream, self.process_batch, checkpoint, available_now, processing_time)
