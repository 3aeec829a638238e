"""Sending this package to the executors' Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import tablewright


def send_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, once per application."""
    _send(spark, spark.sparkContext.applicationId)


@lru_cache(maxsize=8)
def _send(spark: SparkSession, application: str) -> None:
    home = Path(tablewright.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="tablewright-"), "tablewright")
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", home.parent, home.name))
