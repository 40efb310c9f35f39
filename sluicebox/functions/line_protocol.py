"""Line protocol serialisation for InfluxDB and compatible time-series databases."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, regexp_replace


def to_line_protocol(
    measurement: Column,
    tags: Mapping[str, Column],
    fields: Mapping[str, Column],
    timestamp_ns: Column,
) -> Column:
    """Format a point as ``measurement,tag=value field=1.5 time``, omitting null fields. Keys must not need escaping."""
    tag_set = [
        concat(lit(f"{name}="), _escape(value, ", ="))
        for name, value in sorted(tags.items())
    ]
    field_set = [
        concat(lit(f"{name}="), value.cast("string")) for name, value in fields.items()
    ]
    series_key = concat_ws(",", _escape(measurement, ", "), *tag_set)
    return concat_ws(" ", series_key, concat_ws(",", *field_set), timestamp_ns)


def _escape(text: Column, special_chars: str) -> Column:
    return regexp_replace(text, f"[{special_chars}]", r"\\$0")
