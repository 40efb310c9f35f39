"""Mapping arrays of keys, such as token lists, to values through a lookup table."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, lit, sort_array
from pyspark.sql.types import ArrayType

from sluicebox.operators.lookups import Lookup
from sluicebox.operators.slicing import slice_batches

# Wider values, repeated in every row of a batch, could exceed the Arrow array size limit.
_MAX_IN_PLACE_WIDTH = 16 * 2**10
# Byte budget per slice, assuming one value per row. Wider values mean fewer rows per slice.
_SLICE_BYTES = 4 * 2**20


class ArrayLookup(Lookup):
    """Maps array elements through a two-column (key, value) lookup table.

    Keys with null values are dropped. Unmatched keys are also dropped, unless ``keep_unknown`` is set.
    """

    def __init__(self, table: DataFrame, keep_unknown: bool = False):
        super().__init__(
            table.toDF("_key", "_value").withColumn("_known", lit(True)), ["_key"]
        )
        self.keep_unknown = keep_unknown

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each key in ``column`` with its value, preserving order. The other columns must form a unique key.

        Small tables are broadcast and applied in a UDF. Otherwise the arrays are exploded, joined and regrouped.
        """
        id_columns = [name for name in df.columns if name != column]
        if self.is_small and self.widest_row <= _MAX_IN_PLACE_WIDTH:
            return df.select(*id_columns, self._in_place(column).alias(column))
        value_sql = "if(_known, _value, _key)" if self.keep_unknown else "_value"
        indexed_value = expr(
            f"if({value_sql} IS NULL, NULL, struct(position, {value_sql} AS value))"
        )
        ordered_values = sort_array(collect_list(indexed_value))["value"]
        return (
            self.attach_to_elements(df, column)
            .groupBy(*id_columns)
            .agg(ordered_values.alias(column))
        )

    @cached_property
    def _in_place(self) -> Callable[[str], Column]:
        entries = self.table.dropna(subset="_key").toArrow()
        keep_unknown = self.keep_unknown
        # A pandas Index builds its hash table lazily and caches it, so each worker builds it only once.
        broadcast_lookup = self.table.sparkSession.sparkContext.broadcast(
            (pd.Index(entries["_key"].to_numpy()), entries["_value"].combine_chunks())
        )
        rows_per_slice = _SLICE_BYTES // max(self.widest_row, 1)

        def translate_batch(batch: pa.Array) -> pa.Array:
            (index, values), keys = (
                broadcast_lookup.value,
                batch.flatten().dictionary_encode(),
            )
            positions = index.get_indexer(
                keys.dictionary.to_numpy(zero_copy_only=False)
            )
            mapped_values = values.take(pa.array(positions, mask=positions < 0))
            if keep_unknown:
                mapped_values = pc.if_else(
                    positions < 0, keys.dictionary, mapped_values
                )
            translated = mapped_values.take(keys.indices)
            cumulative_valid_counts = np.append(0, np.cumsum(translated.is_valid()))
            offsets = np.append(0, np.cumsum(batch.value_lengths().fill_null(0)))
            return pa.ListArray.from_arrays(
                cumulative_valid_counts[offsets], translated.drop_null()
            )

        @arrow_udf(ArrayType(self.table.schema["_value"].dataType))
        def translate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(translate_batch, slice_batches(batches, rows_per_slice))

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in an inferred filter.
        return translate.asNondeterministic()
