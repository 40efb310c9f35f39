"""Import water samples from externally produced Avro files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_contains, col, when

from sluicebox.plans.water.readings import KEY_TO_COLUMN, PAYLOAD_KEYS
from sluicebox.sources.avro_files import read_avro_files
from sluicebox.sources.tables import save_tables


def import_avro(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load the Avro file or directory at ``path`` into the ``samples`` table in ``output`` and return the table.

    Fields are matched to the JSON keys by name; extra fields are ignored. ``absent_fields`` lists the readings
    missing from a sample's file, and ``sample_id`` is null if absent. Unreadable files are listed in ``rejected_files``.
    """
    records, rejected = read_avro_files(spark, path, ["sample_id", *PAYLOAD_KEYS])
    missing_fields = [
        when(array_contains("absent_fields", key), name)
        for key, name in KEY_TO_COLUMN.items()
    ]
    samples = records.select(
        col("sample_id").try_cast("bigint"),
        *[col(key).alias(name) for key, name in KEY_TO_COLUMN.items()],
        array_compact(array(*missing_fields)).alias("absent_fields"),
    )
    return save_tables({"samples": samples, "rejected_files": rejected}, output)[
        "samples"
    ]
