"""Micro-batches that count as a whole or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.commits import CommitLog
from ledgerline.sources.snapshots import file_system


class OvertakenError(RuntimeError):
    """Another run added a batch meanwhile, so this one was worked out from an old state."""


class BatchLog(CommitLog):
    """The batches of a table: a folder each below ``table_path``, and an entry for each that is complete.

    Rows are written to a hidden folder, which gets its name after the entry was added. If a run stops
    in between, the next reader completes it. So streams over ``table_path`` see only batches that count.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        super().__init__(spark, f"{table_path.rstrip('/')}/_commits")
        self.table_path = table_path.rstrip("/")
        # Folder last seen complete: entries in a row may share one.
        self._completed = ""

    def folder(self, entry: dict) -> str:
        return f"{self.table_path}/{entry['folder']}"

    @staticmethod
    def is_done(last: dict, stream: str, batch_id: int) -> bool:
        """Whether a stream's batch has an entry; a stream only ever repeats its last one."""
        return last.get("streams", {}).get(stream, -1) >= batch_id

    def write(self, rows: DataFrame, name: str) -> dict[str, str]:
        """Write rows that no reader sees yet; the result belongs in the entry that makes them count."""
        folder, written = f"batch_id={name}", f"_written/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.table_path}/{written}")
        return {"folder": folder, "written": written}

    def add(self, entry: dict, after: int) -> None:
        """Add entry ``after + 1`` for written rows."""
        if not self.append(entry, after):
            raise OvertakenError(f"{self.table_path}: entry {after + 1} exists")
        self._complete(entry)

    def _complete(self, entry: dict) -> None:
        if entry["folder"] == self._completed:
            return
        fs, final = file_system(self.spark, self.folder(entry))
        if not fs.exists(final):
            try:
                fs.rename(file_system(self.spark, f"{self.table_path}/{entry['written']}")[1], final)
            except Py4JJavaError:
                if not fs.exists(final):  # otherwise another reader was faster
                    raise
        self._completed = entry["folder"]

    def last(self) -> tuple[int, dict]:
        number, entry = super().last()
        if entry:
            self._complete(entry)
        return number, entry

    def since(self, number: int = 0) -> list[tuple[int, dict]]:
        entries = super().since(number)
        if entries:
            self._complete(entries[-1][1])
        return entries


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
                  processing_time: str | None) -> StreamingQuery:
    """Run ``process`` on the micro-batches of a stream: on what there is now, or forever at an interval."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
