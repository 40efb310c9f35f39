"""Many-to-one joins that keep partitions balanced regardless of lookup table size and key skew."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sluicebox.scratch import materialize

BROADCAST_BYTES_CONF = "spark.sluicebox.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_SLOT_BYTES = 24


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, erring on the high side."""
    return expr(
        " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ),
            ]
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold. This runs a job, so materialize expensive inputs first."""
    return _estimate_table_size(df).total <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it fits the threshold, otherwise leave it to be shuffled. For joins on unique keys."""
    return broadcast(df) if fits_broadcast(df) else df


class Lookup:
    """A lookup table with at most one row per key, sized once and then joined to any number of inputs.

    A table within the broadcast threshold is broadcast in full. Otherwise only the hot keys are: those whose
    fraction of the input rows is at least their fraction of the threshold. The fractions sum to 1, so these
    entries fit the threshold, and every key left for the shuffle join has a negligible fraction of the rows.

    ``uses`` names a column of the table with precomputed input row counts per key. It avoids recounting
    them, and is joined like any other column.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], uses: str | None = None
    ):
        self.table = lookup_df
        self.keys = list(keys)
        self.uses = uses
        size = _estimate_table_size(lookup_df)
        self.is_small = size.total <= get_broadcast_threshold(lookup_df.sparkSession)
        self.widest_row = size.widest

    def steady(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if the lookup table is large, as ``attach`` then reads it more than once."""
        return df if self.is_small else materialize(df)

    def attach(
        self, df: DataFrame, how: str = "left", sparse: bool = False
    ) -> DataFrame:
        """Join the lookup table's non-key columns to ``df``. ``how`` is 'left' or 'inner'.

        Set ``sparse`` if ``df`` references few of the keys: an extra scan of it prunes the rest before the shuffle.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        hot_lookup_df = self._hot_by_own_uses if self.uses else self._hot_among(df)
        # Null join keys never match, so their rows skip the shuffle along with those of the hot keys.
        has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in self.keys))
        is_resolved = (
            col("_listed") if how == "inner" else isnotnull("_listed") | ~has_key
        )
        hot_df = (
            df.join(broadcast(hot_lookup_df), self.keys, "left")
            .filter(is_resolved)
            .drop("_listed")
        )
        cold_df = df.filter(has_key).join(
            broadcast(hot_lookup_df.select(*self.keys)), self.keys, "left_anti"
        )
        lookup_df = self._reached_by(cold_df) if sparse else self.table
        return hot_df.unionByName(cold_df.join(lookup_df.hint("merge"), self.keys, how))

    def attach_to_elements(self, df: DataFrame, array_col: str) -> DataFrame:
        """Explode an array of keys, adding each element's ``position``, and left join the lookup table.

        An empty array produces one row with nulls in the added columns.
        """
        (key,) = self.keys
        exploded_df = self.steady(df).select(
            "*", posexplode_outer(array_col).alias("position", key)
        )
        return self.attach(exploded_df.drop(array_col))

    def _reached_by(self, df: DataFrame) -> DataFrame:
        """Prune the table to entries that ``df`` may match, hashing keys into as many buckets as can be broadcast."""
        num_buckets = max(get_broadcast_threshold(df.sparkSession) // _SLOT_BYTES, 1)
        bucket = pmod(
            xxhash64(
                *[col(key).cast(self.table.schema[key].dataType) for key in self.keys]
            ),
            num_buckets,
        )
        used_buckets_df = df.select(bucket.alias("_slot")).distinct()
        return self.table.join(
            broadcast(used_buckets_df), bucket == col("_slot"), "left_semi"
        )

    @cached_property
    def _hot_by_own_uses(self) -> DataFrame:
        entries_df = self.table.withColumns(
            {"_listed": lit(True), "_uses": col(self.uses)}
        )
        return self._hottest(entries_df, entries_df)

    def _hot_among(self, df: DataFrame) -> DataFrame:
        """Return entries for the hot keys in ``df``. ``_listed`` is false for keys missing from the lookup table."""
        key_counts_df = materialize(
            df.groupBy(*self.keys).agg(count("*").alias("_uses"))
        )
        entries_df = key_counts_df.join(
            self.table.withColumn("_listed", lit(True)), self.keys, "left"
        )
        return self._hottest(entries_df.fillna({"_listed": False}), key_counts_df)

    def _hottest(self, entries_df: DataFrame, key_counts_df: DataFrame) -> DataFrame:
        row_fraction = try_divide("_uses", key_counts_df.agg(F.sum("_uses")).scalar())
        is_hot = row_fraction * get_broadcast_threshold(
            entries_df.sparkSession
        ) >= estimate_row_bytes(self.table)
        return materialize(entries_df.filter(is_hot).drop("_uses"))


def _estimate_table_size(df: DataFrame) -> Row:
    """Estimate the size in bytes of the whole table (``total``) and of its largest row (``widest``)."""
    sizes_df = df.select(estimate_row_bytes(df).alias("bytes"))
    return sizes_df.selectExpr(
        "coalesce(sum(bytes), 0) AS total", "coalesce(max(bytes), 0) AS widest"
    ).first()


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for the size of one value: eight bytes per slot, plus any variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _value_size_sql("item", data_type.elementType)
        if element_size_sql.isdigit():
            return f"24 + {element_size_sql}L * coalesce(array_size({value_sql}), 0)"
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {element_size_sql}), 0)"
    return "8"
