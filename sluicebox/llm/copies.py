"""Drop or replicate full documents according to copy counts computed on a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from sluicebox.operators.lookups import Lookup
from sluicebox.scratch import materialize

_REPEATS_PER_CHUNK = 1024


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    first = col(index_col)
    last = col(count_col) - 1
    chunks_df = df.filter(last >= 0).withColumn(
        index_col, explode(sequence(lit(0), last, lit(_REPEATS_PER_CHUNK)))
    )
    chunks_df = chunks_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return chunks_df.withColumn(
        index_col, explode(sequence(first, least(first + _REPEATS_PER_CHUNK - 1, last)))
    )


def apply_copy_counts(docs: DataFrame, key: Column, counts_df: DataFrame) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``key`` is the struct used as the join key. ``counts_df`` has one row per key, with the columns ``key``, ``rows``
    (number of matching rows in ``docs``) and ``copies`` (total output rows for that key). Unmatched documents are
    kept once. Rows that share a key are treated as duplicates, so an arbitrary one represents the group.
    """
    counts_df = materialize(
        counts_df.select("key", "rows", "copies").filter("rows != 1 OR copies != 1")
    )
    keyed_df = docs.select(key.alias("key"), struct("*").alias("document"))
    joined_df = Lookup(counts_df, ["key"], uses="rows").attach(keyed_df)
    unique_df = joined_df.filter(coalesce("rows", lit(1)) == 1)
    result_df = unique_df.select(
        inline(array_repeat("document", coalesce("copies", lit(1)).cast("int")))
    )
    if counts_df.filter("rows > 1 AND copies > 0").isEmpty():
        return result_df
    deduped_df = (
        joined_df.filter("rows > 1")
        .groupBy("key", "copies")
        .agg(F.first("document").alias("document"))
    )
    return result_df.union(
        repeat_rows(deduped_df, "copies", "copy").select("document.*")
    )
