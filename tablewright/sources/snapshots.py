"""Versioned tables with an explicit commit record.

Plain Parquet folders cannot be updated in place, and overwriting the folder a job is reading
loses data when the job dies halfway.  A ``SnapshotStore`` therefore never rewrites or removes
anything that a reader may use: every write goes to a new folder, and a version becomes visible only
when its small commit record is written.  One commit can name several tables (say a new product state and the
audit-log rows that produced it), so they become visible together, and it can carry metadata
such as the last change applied, which a restarted job reads to skip work already done.

Tables are either ``replace`` (the latest committed folder is the table) or ``append`` (the
table is the union of every committed folder).  ``compact`` turns the many small files of an appended
table into few, and ``remove_replaced`` then frees their space.
"""

from __future__ import annotations

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

REPLACE, APPEND = "replace", "append"
# The usual size of a compacted file.
FILE_BYTES = 256 << 20
# Folders that this process has written; only these may be removed.
_written: set[str] = set()
_COMMIT_SCHEMA = "version BIGINT, table STRING, mode STRING, path STRING, meta STRING"


class SnapshotStore:
    """Versioned Parquet tables under ``root`` (a folder every executor can reach).

    ``declared`` gives the columns and types of tables by name; rows that differ are not written."""

    def __init__(self, spark: SparkSession, root: str, declared: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.declared = declared or {}
        self._records: list[tuple] | None = None

    # -- commit records ---------------------------------------------------------------
    def commits(self) -> DataFrame:
        """All commit records: version, table, mode, path, meta (one row per table written)."""
        return self.spark.createDataFrame(self.records(), _COMMIT_SCHEMA)

    def records(self) -> list[tuple]:
        """The commit records, read once per store (a few rows per version) and then kept
        up to date by this store's own commits."""
        if self._records is None:
            try:
                rows = (
                    self.spark.read.schema(_COMMIT_SCHEMA)
                    .option("recursiveFileLookup", True)
                    .json(f"{self.root}/_commits")
                    .collect()
                )
            except AnalysisException:
                rows = []
            self._records = sorted(tuple(r) for r in rows)
        return self._records

    def latest_version(self) -> int:
        """The highest committed version, 0 when nothing is committed."""
        return max((r[0] for r in self.records()), default=0)

    def meta(self, version: int | None = None) -> dict[str, Any]:
        """Metadata stored with a commit (the latest by default); empty when none."""
        v = self.latest_version() if version is None else version
        texts = [r[4] for r in self.records() if r[0] == v and r[4]]
        return json.loads(texts[0]) if texts else {}

    def progress(self, key: str) -> dict[str, Any]:
        """Metadata of the latest commit that holds ``key``, whatever was committed since."""
        for _, _, _, _, text in reversed(self.records()):
            if text and key in (found := json.loads(text)):
                return found
        return {}

    # -- writing ----------------------------------------------------------------------
    def stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of ``table``; invisible to readers until committed."""
        if table in self.declared:
            columns = T.StructType.fromDDL(self.declared[table])
            want, got = ([(f.name, f.dataType.simpleString()) for f in s.fields] for s in (columns, df.schema))
            if want != got:
                raise ValueError(f"{table} is declared with the columns {want}, not {got}")
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        _written.add(path)
        return path

    def stage_all(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Stage several tables; returns table -> staged folder.

        The writes are independent Spark jobs submitted from separate threads, so small ones
        share the executors instead of running one after another.  A failed write leaves only
        folders that no commit names."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {table: pool.submit(self.stage, table, df) for table, df in tables.items()}
            return {table: future.result() for table, future in futures.items()}

    def commit(self, tables: dict[str, tuple[str, str]], meta: dict[str, Any] | None = None) -> int:
        """Make staged folders visible as the next version.

        ``tables`` maps a table name to ``(mode, staged_path)``.  Returns the new version."""
        version = self.latest_version() + 1
        text = json.dumps(meta or {}, sort_keys=True)
        rows = [(version, name, mode, path, text) for name, (mode, path) in tables.items()]
        record = self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
        record.write.json(f"{self.root}/_commits/v{version:012d}")
        self._records = sorted([*self.records(), *rows])
        return version

    # -- compacting -------------------------------------------------------------------
    def _folder(self, path: str) -> tuple[Any, Any]:
        """The file system that holds a folder, and its path there."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> bool:
        """Rewrite ``table`` into as few files as its size calls for; tells whether it had to.

        The rows stay the same.  They are read from the old files until the new ones are committed, so a
        compaction that stops midway changes nothing, and later appends go on as before.  A table that
        already is one folder stays as it is."""
        paths = self.paths(table)
        if len(paths) < 2:
            return False
        size = sum(system.getContentSummary(path).getLength() for system, path in map(self._folder, paths))
        files = max(1, math.ceil(size / file_bytes))
        self.commit({table: (REPLACE, self.stage(table, self.read(table).coalesce(files)))})
        return True

    def remove_replaced(self, table: str) -> int:
        """Remove the folders that ``table`` no longer consists of and this process has written.

        To be called when no job reads an earlier version any more; those cannot be read afterwards.
        Returns how many folders went."""
        named = {path for _, name, _, path, _ in self.records() if name == table}
        old = (named - set(self.paths(table))) & _written
        for path in old:
            system, folder = self._folder(path)
            system.delete(folder, True)
            _written.discard(path)
        return len(old)

    # -- reading ----------------------------------------------------------------------
    def paths(self, table: str, version: int | None = None) -> list[str]:
        """Folders that make up ``table`` as of ``version`` (the latest by default)."""
        paths: list[str] = []
        for v, name, mode, path, _ in self.records():
            if name != table or (version is not None and v > version):
                continue
            paths = [path] if mode == REPLACE else [*paths, path]
        return paths

    def read(self, table: str, schema: str | None = None, version: int | None = None) -> DataFrame:
        """The committed contents of ``table``; empty (with ``schema``) when never committed."""
        paths = self.paths(table, version)
        if not paths:
            if schema is None:
                raise KeyError(f"table {table!r} has no committed version in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)
