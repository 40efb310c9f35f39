"""Impute blank values in string columns with deterministic random numbers."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, floor, format_string, when

from sluicebox.functions.draws import DEFAULT_SEED, uniform
from sluicebox.functions.text import is_blank


def impute_uniform(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    key_col: str,
    seed: int = DEFAULT_SEED,
    integer_cols: Collection[str] = (),
) -> DataFrame:
    """Fill blanks in the columns of ``ranges`` with uniform random values, and list the filled columns in ``imputed``.

    Values have 14 decimal places, except in ``integer_cols``, where they are integers with both bounds inclusive.
    They depend only on the seed, the column name and ``key_col``, so a filter and a sink always see the same value.
    """
    filled_cols, imputed_names = {}, []
    for name, (low, high) in ranges.items():
        original = col(name)
        random_value = uniform(f"impute {name}", seed, key_col)
        if name in integer_cols:
            fill_value = floor(random_value * (high - low + 1) + low).cast("string")
        else:
            fill_value = format_string("%.14f", random_value * (high - low) + low)
        is_missing = is_blank(original)
        filled_cols[name] = when(is_missing, fill_value).otherwise(original)
        imputed_names.append(when(is_missing, name))
    return df.withColumns(
        {**filled_cols, "imputed": array_compact(array(*imputed_names))}
    )
