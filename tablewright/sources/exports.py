"""Report exports: JSON lines and CSV with display headers.

A report is written as part files under a folder, one JSON value per line, so the write is as
parallel as the report.  An export never deletes an earlier one: each export is a new folder
committed in a ``SnapshotStore`` under the report's name, and the latest commit is the
current export.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.snapshots import REPLACE, SnapshotStore


def json_array_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: a JSON array of the row's values in column order.

    Integers and floats are JSON numbers (a FLOAT keeps its short form, 2.3 not
    2.299999952316284), decimals are JSON strings with their stored digits, NULL is null and
    non-ASCII text is written as itself."""
    values = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DecimalType | T.DateType | T.TimestampType):
            c = c.cast("string")
        values.append(c.cast("variant"))
    return df.select(F.to_json(F.array(*values)).alias("line"))


def json_object_lines(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One ``line`` per row: a JSON object naming the columns ``names`` in order; NULL kept."""
    fields = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names, strict=True)]
    return df.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("line")
    )


def export_lines(store: SnapshotStore, report: str, lines: DataFrame) -> str:
    """Write ``lines`` (one string column) as text files and commit them as ``report``."""
    path = f"{store.root}/{report}/{uuid.uuid4().hex}"
    lines.write.text(path)
    store.commit({report: (REPLACE, path)}, {"format": "jsonl"})
    return path


def export_all(store: SnapshotStore, reports: dict[str, DataFrame]) -> None:
    """Write several reports (each one ``line`` column) and commit them in one version."""
    def write(report: str, lines: DataFrame) -> str:
        path = f"{store.root}/{report}/{uuid.uuid4().hex}"
        lines.write.text(path)
        return path

    # Independent writes, submitted together so small reports share the executors.
    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        futures = {report: pool.submit(write, report, lines) for report, lines in reports.items()}
        staged = {report: (REPLACE, future.result()) for report, future in futures.items()}
    store.commit(staged, {"format": "jsonl"})


def export_csv(store: SnapshotStore, report: str, df: DataFrame, headers: Sequence[str]) -> str:
    """Write ``df`` as comma CSV with display headers and minimal quoting; commit it."""
    path = f"{store.root}/{report}/{uuid.uuid4().hex}"
    (
        df.toDF(*headers)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    store.commit({report: (REPLACE, path)}, {"format": "csv"})
    return path


def read_lines(store: SnapshotStore, report: str) -> DataFrame:
    """The current export of ``report`` as a ``line`` column."""
    paths = store.paths(report)
    return store.spark.read.text(*paths).withColumnRenamed("value", "line")

