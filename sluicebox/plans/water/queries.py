"""Sensor jobs exposed as queries over a folder of input tables. Job output is written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.ordering import top_n_rows
from sluicebox.operators.profiles import profile_numeric_strings
from sluicebox.plans.water import consumers, destinations, readings
from sluicebox.plans.water.publishing import CLEAN_TOPIC, RAW_TOPIC
from sluicebox.plans.water.readings import READING_COLUMNS
from sluicebox.scratch import create_scratch_folder
from sluicebox.sources.catalog import read_table, table_path
from sluicebox.sources.topics import FolderTopic, open_topic
from sluicebox.streaming.runner import await_all

TRIAL_ROW_COUNT = 60


def water_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 60 samples of the export, for a trial publish or a preview."""
    head_df = top_n_rows(
        read_table(spark, sf_dir, "water_samples"),
        ["sample_id"],
        TRIAL_ROW_COUNT,
        "line_no",
    )
    return head_df.select("sample_id", "line_no", *READING_COLUMNS)


def water_missing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile blank, numeric and invalid values per reading to show how much data would be imputed."""
    return profile_numeric_strings(
        read_table(spark, sf_dir, "water_samples"), READING_COLUMNS, "reading"
    )


def water_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the samples with blank readings imputed from reproducible random draws."""
    return readings.impute(read_table(spark, sf_dir, "water_samples"), "sample_id")


def water_acidic_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the samples with a measured pH below 7."""
    acidic_df = readings.acidic(read_table(spark, sf_dir, "water_samples"))
    return acidic_df.select(
        "sample_id", readings.ph_value().alias("ph_value"), *READING_COLUMNS
    )


def water_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the sensor topic's valid records into ten string readings with a stable ID."""
    return readings.decode(read_table(spark, sf_dir, "water_topic"))


def water_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sensor stream's dead-letter records with their raw payload and rejection reason."""
    job = consumers.QuarantineConsumer(spark, create_scratch_folder(spark))
    await_all(job.start(_open_sensor_topic(spark, sf_dir)))
    return job.dead_letters.read()


def water_clean_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cleaning stream and return the imputed, acidic samples delivered to its output topic."""
    folder = create_scratch_folder(spark)
    job = consumers.CleaningConsumer(
        spark, folder, open_topic(spark, folder, CLEAN_TOPIC)
    )
    await_all(job.start(_open_sensor_topic(spark, sf_dir)))
    return job.delivered()


def water_avro_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the raw stream as Avro and read the archive back."""
    job = consumers.ArchiveConsumer(spark, create_scratch_folder(spark))
    await_all(job.start(_open_sensor_topic(spark, sf_dir)))
    return job.archived()


def water_kv_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the sensor stream into the key-value store and return the stored samples."""
    folder = create_scratch_folder(spark)
    store = destinations.open_item_store(spark, f"{folder}/store")
    await_all(
        consumers.ItemLoader(spark, folder, store).start(
            _open_sensor_topic(spark, sf_dir)
        )
    )
    return destinations.read_stored_samples(store)


def water_timeseries_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the sensor stream into the time-series store and return the stored samples."""
    folder = create_scratch_folder(spark)
    store = destinations.open_point_store(spark, f"{folder}/store")
    await_all(
        consumers.PointLoader(spark, folder, store).start(
            _open_sensor_topic(spark, sf_dir)
        )
    )
    return destinations.read_stored_samples(store)


def water_line_protocol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the topic's samples as line protocol for bulk import into a time-series store."""
    samples_df = readings.cast_readings_to_double(water_decode(spark, sf_dir)).dropna(
        how="all", subset=READING_COLUMNS
    )
    return destinations.as_lines(destinations.to_points(samples_df))


def water_hourly_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly volume, malformed record counts and pH statistics for the sensor stream."""
    job = consumers.HourlyMetricsStream(spark, create_scratch_folder(spark))
    await_all(job.start(_open_sensor_topic(spark, sf_dir)))
    return job.hours.read()


def _open_sensor_topic(spark: SparkSession, sf_dir: str) -> FolderTopic:
    return FolderTopic(spark, RAW_TOPIC, table_path(sf_dir, "water_topic"))
