"""Schemas, record conversions and factory functions for the key-value and time-series stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    unix_millis,
    when,
)

from sluicebox.functions.line_protocol import to_line_protocol
from sluicebox.plans.water.readings import KEY_TO_COLUMN, PAYLOAD_KEYS
from sluicebox.sources import stores
from sluicebox.sources.locations import split_options
from sluicebox.sources.stores import FileStore, RemoteStore, Store
from sluicebox.sources.tables import Table

MEASUREMENT = "water_samples"

_FIELDS = [f"{name} AS {key}" for key, name in KEY_TO_COLUMN.items()]
_ITEM_SCHEMA = "water_data_id string, " + ", ".join(
    f"{key} string" for key in PAYLOAD_KEYS
)
_NUMBERS = ", ".join(f"{key} double" for key in PAYLOAD_KEYS)
_POINT_SCHEMA = (
    f"water_data_id string, measurement string, point_time timestamp, {_NUMBERS}"
)
_SERIES_SCHEMA = f"source string, nanoseconds bigint, {_NUMBERS}"


def as_items(samples: DataFrame) -> DataFrame:
    """Convert each sample to a key-value item whose attribute names match the JSON keys."""
    return samples.selectExpr("water_data_id", *_FIELDS)


def to_points(samples: DataFrame) -> DataFrame:
    """Convert samples with numeric readings to points, timestamped with ``sent_at`` at millisecond precision."""
    point_time = "timestamp_millis(unix_millis(sent_at)) AS point_time"
    return samples.selectExpr(
        "water_data_id", f"'{MEASUREMENT}' AS measurement", point_time, *_FIELDS
    )


def as_lines(points: DataFrame) -> DataFrame:
    """Serialize each point to InfluxDB line protocol in the ``line`` column.

    Points with the same tags and timestamp overwrite each other, but a unique tag per record would cause high
    series cardinality. The ID's last six digits are therefore encoded as nanoseconds, and its prefix as the tag.
    """
    id_prefix, id_suffix = (
        regexp_extract("water_data_id", r"(?s)\A(.+?)([0-9]{0,6})\z", group)
        for group in (1, 2)
    )
    nanoseconds = unix_millis("point_time") * 1_000_000 + lpad(id_suffix, 6, "0").cast(
        "bigint"
    )
    fields = {key: col(key) for key in PAYLOAD_KEYS}
    line = to_line_protocol(
        col("measurement"), {"source": id_prefix}, fields, nanoseconds
    )
    return points.select("water_data_id", line.alias("line"))


def from_series(series: DataFrame) -> DataFrame:
    """Reconstruct the points serialized by ``as_lines`` from their ``source`` tag, ``nanoseconds`` and fields."""
    id_suffix = pmod("nanoseconds", lit(1_000_000))
    padded_suffix = format_string("%06d", id_suffix)
    record_id = concat(
        "source",
        when(col("source").rlike(r"[0-9]\z"), padded_suffix).otherwise(
            id_suffix.cast("string")
        ),
    )
    point_time = expr("timestamp_millis(nanoseconds DIV 1000000) AS point_time")
    return series.select(
        record_id.alias("water_data_id"),
        lit(MEASUREMENT).alias("measurement"),
        point_time,
        *PAYLOAD_KEYS,
    )


def open_item_store(spark: SparkSession, location: str) -> Store:
    """Open the key-value store at ``location``: ``dynamodb://<table>[?region_name=...]`` or a directory."""
    if location.startswith("dynamodb://"):
        table, options = split_options(location)
        connect, scan = (
            partial(func, table, **options)
            for func in (stores.dynamodb_client, stores.scan_dynamodb)
        )
        return RemoteStore(connect, "water_data_id", scan=scan, schema=_ITEM_SCHEMA)
    return FileStore(Table(spark, location, ["water_data_id"], _ITEM_SCHEMA))


def open_point_store(spark: SparkSession, location: str) -> Store:
    """Open the time-series store at ``location``: ``influxdb://<bucket>[?config_file=...]`` or a directory."""
    if location.startswith("influxdb://"):
        bucket, options = split_options(location)
        connect = partial(stores.influxdb_client, bucket, **options)
        scan = partial(stores.scan_influxdb, bucket, MEASUREMENT, **options)
        return RemoteStore(
            connect, "water_data_id", as_lines, 5000, scan, _SERIES_SCHEMA, from_series
        )
    return FileStore(Table(spark, location, ["water_data_id"], _POINT_SCHEMA))


def read_stored_samples(store: FileStore) -> DataFrame:
    """Read a file-backed store, renaming the JSON keys to their reading column names."""
    return store.read().withColumnsRenamed(KEY_TO_COLUMN)
