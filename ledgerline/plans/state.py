"""Where a pipeline keeps its tables.

``PipelineState`` pairs a read-only folder of initial tables with a writable run
folder. Jobs never modify the initial tables: they append topic messages,
landed raw rows and staging outcomes below the run folder, and write the changed parts of
the other tables there. The current state of every table is
derived from the initial table plus what the run folder holds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import extract, staging
from ledgerline.plans.raw_table import RawTable
from ledgerline.plans.stage_table import ROWS_PER_RANGE, StageTable
from ledgerline.session import configure, new_run_dir
from ledgerline.sources.commits import CommitLog
from ledgerline.sources.cursors import Cursors
from ledgerline.sources.tables import read_table, read_watermarks, table_path
from ledgerline.sources.topics import FileTopicLog
from ledgerline.specs import SPECS, EntitySpec


@dataclass
class PipelineState:
    spark: SparkSession
    tables_dir: str
    root: str
    topic_partitions: int = 6
    # Optional reader of the source tables (for instance a JdbcSource); Parquet files otherwise.
    source_reader: object = None
    rows_per_range: int = ROWS_PER_RANGE
    specs: tuple[EntitySpec, ...] = SPECS
    # Folder of the source tables, if not ``tables_dir``.
    sources_dir: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, tables_dir: str, label: str) -> "PipelineState":
        """A state over ``tables_dir`` with a new run folder below the shared folder."""
        configure(spark)
        return cls(spark, tables_dir.rstrip("/"), new_run_dir(spark, label))

    # Sources and control table -----------------------------------------------------------

    def source(self, spec: EntitySpec) -> DataFrame:
        if self.source_reader is not None:
            return self.source_reader.table(spec)
        return read_table(self.spark, self.sources_dir or self.tables_dir, spec.source_name)

    def source_rows_above(self, spec: EntitySpec, bounds) -> DataFrame:
        """Source rows a run publishes: ``previous_watermark < id <= max_id``."""
        if self.source_reader is not None:
            return self.source_reader.rows_above(spec, bounds)
        return extract.extract(self.source(spec), spec, bounds.previous_watermark, bounds.max_id)

    @property
    def cursors(self) -> Cursors:
        return Cursors(self.spark, f"{self.root}/cursors", read_watermarks(self.spark, self.tables_dir))

    def watermarks(self) -> DataFrame:
        return self.cursors.table()

    # Topic log ---------------------------------------------------------------------------

    def topic_log(self) -> FileTopicLog:
        return FileTopicLog(
            self.spark,
            f"{self.root}/topics",
            base_paths=(table_path(self.tables_dir, "topic_messages"),),
            partitions=self.topic_partitions,
        )

    # Raw and stage tables ----------------------------------------------------------------

    @property
    def raw_table(self) -> RawTable:
        return RawTable(self.spark, table_path(self.tables_dir, "raw_events"), self.root)

    def stage_table(self, spec: EntitySpec) -> StageTable:
        base = read_table(self.spark, self.tables_dir, spec.stage_name)
        return StageTable(self.spark, spec, base, f"{self.root}/{spec.stage_name}", self.rows_per_range)

    def stage(self, spec: EntitySpec) -> DataFrame:
        """The current stage table, with the outcomes that are not merged yet."""
        table = self.stage_table(spec)
        log = self.raw_table.outcomes
        outcomes = log.read(log.since(table.merged()))
        return table.read() if outcomes is None else staging.apply(table.read(), outcomes, spec)

    def write_stages(self, specs: tuple[EntitySpec, ...] | None = None) -> dict[str, int]:
        """Merge new outcomes into the stage tables; returns the number of rows written by entity.

        Only outcomes that a table lacks are read, and only ranges of ids that they touch. The tables are
        independent and are written concurrently.
        """
        log, specs = self.raw_table.outcomes, specs or self.specs

        def merge(spec: EntitySpec) -> int:
            table = self.stage_table(spec)
            entries = log.since(table.merged())
            return table.apply(log.read(entries), entries[-1][0]) if entries else 0

        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            return dict(zip([s.entity for s in specs], pool.map(merge, specs)))

    def claim(self, job: str) -> AbstractContextManager[None]:
        """Keep other runs of the same job waiting meanwhile."""
        return CommitLog(self.spark, f"{self.root}/_claims/{job}").claim()
