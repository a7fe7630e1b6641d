"""Preparing Python workers: the package's code, and batches that suit long texts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import tessera
from tessera.session import limit_batches

_shipped: set[str] = set()


#: Rows that go to a worker at once.  Documents are long, so the usual 10,000 take much memory.
ROWS_PER_BATCH = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Send the package to all workers, once per application, and keep the session's batches small."""
    limit_batches(spark, ROWS_PER_BATCH)
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        source = os.path.dirname(os.path.dirname(os.path.abspath(tessera.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="tessera-code-"), "tessera-code")
        context.addPyFile(shutil.make_archive(archive, "zip", source, "tessera"))
        _shipped.add(context.applicationId)
