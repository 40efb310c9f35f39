"""Ingestion of daily logon counts exported by an external system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.operators.ordering import first_per_key
from sluicebox.plans.logons.columns import ACCOUNT_KEYS, ACCOUNT_DAY_KEYS, COUNT_COLUMNS
from sluicebox.sources.catalog import require_columns
from sluicebox.sources.csv_files import read_inferred_csv, with_line_numbers
from sluicebox.sources.tables import save_table


def read_daily_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read daily counts from CSV files with a header row into the ``logon_daily`` schema.

    Headers may be snake_case (``dst_user``) or PascalCase (``DstUser``). A missing ``row_id`` column is generated
    from line order.
    """
    df = read_inferred_csv(
        spark,
        path,
        ["row_id", *ACCOUNT_DAY_KEYS, *COUNT_COLUMNS],
        text_columns=ACCOUNT_KEYS,
        **options,
    )
    require_columns(
        df.columns, [*ACCOUNT_DAY_KEYS, *COUNT_COLUMNS], f"The daily export at {path}"
    )
    if "row_id" not in df.columns:
        df = with_line_numbers(df, "row_id")
    # Cast via string to handle any inferred type: date, timestamp or string.
    log_date = col("log_date").cast("string").cast("date")
    counts = [col(name).cast("bigint") for name in COUNT_COLUMNS]
    return df.select(col("row_id").cast("bigint"), *ACCOUNT_KEYS, log_date, *counts)


def load_daily_csv(spark: SparkSession, path: str, output: str, **options) -> DataFrame:
    """Overwrite the typed table at ``output`` with the CSV data at ``path``, and return it."""
    return save_table(read_daily_csv(spark, path, **options), output)


def get_first_row_per_account(daily: DataFrame) -> DataFrame:
    """Return each account's first row by ``row_id``, with null counts filled with 0."""
    return first_per_key(daily, ACCOUNT_KEYS, "row_id").fillna(0, subset=COUNT_COLUMNS)
