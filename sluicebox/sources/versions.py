"""Versioning for multi-table models, so that all of their tables are replaced atomically."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sluicebox.sources.tables import load_table, save_table


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path under ``folder``, and make it the current version if the block exits without error."""
    version = uuid.uuid4().hex
    yield f"{folder}/{version}"
    save_table(
        spark.sql("SELECT :version AS version", {"version": version}),
        f"{folder}/current",
    )


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently committed version."""
    version = load_table(spark, f"{folder}/current").first().version
    return f"{folder}/{version}"
