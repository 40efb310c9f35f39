"""Helpers for file formats that Spark has no writer for, which tasks write and read directly.

Each task attempt writes to unique file names and returns them as rows, which Spark commits as a manifest table.
Readers only open files listed in the manifest, so they never see orphaned files from a lost executor.
"""

import uuid

from pyspark.sql import DataFrame


def generate_file_name() -> str:
    """Return a unique file name in one of 256 subfolders, since file systems may limit the entries per folder."""
    name = uuid.uuid4().hex
    return f"{name[:2]}/{name}"


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest into as many partitions as it has files.

    Spark would otherwise treat it as a small table and read every file in a single task.
    """
    return manifest.repartition(max(manifest.count(), 1))
