"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sluicebox.sources.filesystem import escape_glob, hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that is removed at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="sluicebox-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is removed when the application exits."""
    filesystem, path = hadoop_path(
        spark, f"{get_shared_folder(spark)}/sluicebox-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint. Use for results that are read multiple times."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use for wide results that benefit from column pruning or predicate pushdown."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
