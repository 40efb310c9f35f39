"""Definitions and transformations for the ten water sample readings. All transformations also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from sluicebox.functions.draws import DEFAULT_SEED
from sluicebox.functions.evaluation import evaluate_once
from sluicebox.functions.numbers import finite_number
from sluicebox.functions.payloads import (
    decode_error_reason,
    decode_json_object,
    encode_json_object,
)
from sluicebox.operators.imputation import impute_uniform
from sluicebox.sources.topics import record_id

# Maps each reading's JSON payload key to the range used to impute blank values.
PAYLOAD_RANGES = {
    "ph": (0, 14),
    "Hardness": (100, 300),
    "Solids": (10000, 30000),
    "Chloramines": (2, 10),
    "Sulfate": (200, 400),
    "Conductivity": (200, 600),
    "Organic_carbon": (10, 20),
    "Trihalomethanes": (30, 100),
    "Turbidity": (2, 5),
    "Potability": (0, 1),
}
KEY_TO_COLUMN = {key: key.lower() for key in PAYLOAD_RANGES}
PAYLOAD_KEYS = tuple(KEY_TO_COLUMN)
READING_COLUMNS = tuple(KEY_TO_COLUMN.values())

NEUTRAL_PH = 7


def assign_record_ids(records: DataFrame) -> DataFrame:
    """Project topic records to ``water_data_id`` (stable across redeliveries), ``sent_at`` and ``payload``."""
    return records.select(record_id().alias("water_data_id"), "sent_at", "payload")


def parse(records: DataFrame) -> DataFrame:
    """Add the ten readings as string columns, plus a rejection ``reason`` that is null for valid payloads."""
    parsed_df = records.withColumn(
        "_sample", evaluate_once(decode_json_object(col("payload"), PAYLOAD_KEYS))
    )
    parsed_df = parsed_df.withColumn(
        "reason", decode_error_reason(col("payload"), col("_sample"))
    )
    reading_exprs = [f"_sample.{key} AS {name}" for key, name in KEY_TO_COLUMN.items()]
    return parsed_df.selectExpr("*", *reading_exprs).drop("_sample")


def filter_valid_samples(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).select(
        "water_data_id", "sent_at", *READING_COLUMNS
    )


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull()).select(
        "water_data_id", "sent_at", "reason", "payload"
    )


def mark_rejected(parsed_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on records that match ``condition`` and are not already rejected."""
    return parsed_df.withColumn("reason", coalesce("reason", when(condition, reason)))


def parse_distinct(records: DataFrame) -> DataFrame:
    """Deduplicate a batch by record ID and parse the payloads."""
    return parse(assign_record_ids(records).dropDuplicates(["water_data_id"]))


def decode(records: DataFrame) -> DataFrame:
    """Return a topic's valid, deduplicated records with their readings as strings."""
    return filter_valid_samples(parse_distinct(records))


def payload() -> Column:
    """Serialize the ten readings as a JSON object."""
    return encode_json_object(KEY_TO_COLUMN)


def impute(
    samples_df: DataFrame,
    key_column: str,
    seed: int = DEFAULT_SEED,
    whole_potability: bool = False,
) -> DataFrame:
    """Impute blank readings. Potability is drawn as a fraction, or as 0 or 1 if ``whole_potability`` is set."""
    ranges = {KEY_TO_COLUMN[key]: bounds for key, bounds in PAYLOAD_RANGES.items()}
    return impute_uniform(
        samples_df, ranges, key_column, seed, ["potability"] if whole_potability else []
    )


def cast_readings_to_double(samples_df: DataFrame) -> DataFrame:
    """Cast the readings to double. Strings that are not finite decimal numbers become null."""
    return samples_df.withColumns(
        {name: finite_number(col(name)) for name in READING_COLUMNS}
    )


def ph_value() -> Column:
    return finite_number(col("ph"))


def acidic(samples_df: DataFrame, threshold: float = NEUTRAL_PH) -> DataFrame:
    """Return the samples whose pH is numeric and strictly below ``threshold``."""
    return samples_df.filter(ph_value() < threshold)
