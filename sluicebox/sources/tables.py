"""File-based output tables with atomic appends, upserts and replacements.

Each write goes to a hidden staging folder, which is renamed to ``version-<v>/commit=<n>`` on completion. A replacement
starts a new version, and the latest version holds the current data. Readers, including file streams, therefore never
see a partial write, and Spark rejects a direct read across versions instead of returning duplicates. Data is never
overwritten or deleted. A table supports only one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    raise_error,
    regexp_extract,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from sluicebox.session import run_concurrently
from sluicebox.sources import filesystem
from sluicebox.sources.catalog import BYTES_PER_BATCH, stream_parquet

# Spark ships this source but registers the short name "avro" only with an extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_LAYOUT_FILE = "_layout.json"
_LAYOUT_FIELDS = ("keys", "partition_by", "file_format", "options")
_MAX_UNMERGED_COMMITS = 4096


@dataclass
class Table:
    """A table stored at ``path``. If ``keys`` is set, rows are upserted using null-safe key equality.

    Upserts are merged on read. Every ``compact_every`` commits, a keyed table is therefore compacted if it has
    doubled in size, which keeps the rewrite cost proportional to the amount of data appended.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)
    compact_every: int = 64

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the keys, partitioning and format it was written with."""
        layout_path = filesystem.find_last_path(spark, path, _LAYOUT_FILE)
        return cls(
            spark,
            path,
            **(
                json.loads(filesystem.read_bytes(spark, layout_path))
                if layout_path
                else {}
            ),
        )

    def append(self, rows: DataFrame, commit_id: str | None = None) -> None:
        """Append ``rows``, unless a write with the same ``commit_id`` has already been committed.

        On a keyed table this is an upsert, and keys must be unique within ``rows``.
        """
        if commit_id is not None and self.has_commit(commit_id):
            return
        commits = self.commits()
        self._write(rows, commits.start, commits.stop, commit_id)
        if self.keys and self._is_worth_compacting(commits.start, len(commits) + 1):
            self.compact()

    def replace(self, rows: DataFrame, made_from: int | None = None) -> DataFrame:
        """Replace the table's data with ``rows`` and return the stored result.

        ``made_from`` is the source table version that the rows were derived from, checked by ``is_made_from``.
        """
        commit_number = self.commits().stop
        self._write(
            rows,
            commit_number,
            commit_number,
            None if made_from is None else f"{commit_number}-from-{made_from}",
        )
        return self.read()

    def is_made_from(self, source_version: int) -> bool:
        """Return whether the latest replacement was derived from ``source_version`` of its source table."""
        return self.has_commit(f"{self.version()}-from-{source_version}")

    def compact(self) -> None:
        """Rewrite the table as a single commit, so that readers do not have to merge many small ones."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        if not (version := self.version()):
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            # limit(0) tells the optimiser that the relation is empty.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.format(self.file_format).options(**self.options)
        df = reader.load(
            filesystem.escape_glob(f"{self.path}/{_format_version_name(version)}"),
            schema=self.schema,
        )
        if self.keys and self._has(version, version + 1):
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc("commit"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("commit", "_age")

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the commit number of the latest replacement, 1 if never replaced, or 0 before the first write."""
        version_path = filesystem.find_last_path(
            self.spark, self.path, "version-" + "[0-9]" * 10
        )
        return int(version_path.rpartition("-")[2]) if version_path else 0

    def commits(self) -> range:
        """Return the current version's commit numbers. They are contiguous, so exponential search finds the last."""
        if not (version := self.version()):
            return range(1, 1)
        upper_bound = 1
        while self._has(version, version + upper_bound):
            upper_bound *= 2
        num_commits = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda offset: not self._has(version, version + offset),
        )
        return range(version, version + num_commits)

    def has_commit(self, commit_id: str) -> bool:
        """Return whether the write with ``commit_id`` has been committed.

        A write records its target path in a pointer file beforehand, and is committed if that path has its ID marker.
        """
        pointer_path = self._note_of(commit_id)
        commit_path = (
            filesystem.exists(self.spark, pointer_path)
            and filesystem.read_bytes(self.spark, pointer_path).decode()
        )
        return bool(commit_path) and filesystem.exists(
            self.spark, f"{self.path}/{commit_path}/_id-{commit_id}"
        )

    def live_folders(self) -> list[str]:
        """Return the current version's commit folders. Data files in all other folders can be expired."""
        commits = self.commits()
        return [
            f"{self.path}/{_place(commits.start, commit_number)}"
            for commit_number in commits
        ]

    def _has(self, version: int, commit_number: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self.path}/{_place(version, commit_number)}"
        )

    def _note_of(self, commit_id: str) -> str:
        if not re.fullmatch(r"\w[\w.-]*", commit_id):
            raise ValueError(
                f"A commit id may hold letters, digits, '_', '.' and '-', not {commit_id!r}"
            )
        return f"{self.path}/_ids/{commit_id}"

    def _is_worth_compacting(self, version: int, num_commits: int) -> bool:
        if num_commits % self.compact_every:
            return False
        folders = _format_version_name(version), _place(version, version)
        current_bytes, initial_bytes = (
            filesystem.get_total_bytes(self.spark, f"{self.path}/{folder}")
            for folder in folders
        )
        return (
            current_bytes >= 2 * initial_bytes or num_commits >= _MAX_UNMERGED_COMMITS
        )

    def _write(
        self,
        rows: DataFrame,
        version: int,
        commit_number: int,
        commit_id: str | None = None,
    ) -> None:
        if commit_number == 1 and (self.keys or self.partition_by or self.options):
            layout = json.dumps({name: getattr(self, name) for name in _LAYOUT_FIELDS})
            filesystem.write_text(self.spark, f"{self.path}/{_LAYOUT_FILE}", layout)
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        commit_path = _place(version, commit_number)
        # Publish a new version atomically with its first commit.
        publish_path = (
            _format_version_name(version) if commit_number == version else commit_path
        )
        data_path = staging_path + commit_path.removeprefix(publish_path)
        rows.write.format(self.file_format).options(**self.options).partitionBy(
            *self.partition_by
        ).save(data_path)
        if commit_id is not None:
            filesystem.write_text(self.spark, f"{data_path}/_id-{commit_id}", "")
            filesystem.write_text(self.spark, self._note_of(commit_id), commit_path)
        filesystem.rename(self.spark, staging_path, f"{self.path}/{publish_path}")
        self.schema = self.schema or rows.schema


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return the stored result."""
    return Table(rows.sparkSession, path).replace(rows)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace multiple tables in ``folder`` concurrently and return the stored results by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(save_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def load_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table written by one of the jobs, or plain Parquet files."""
    if _contains_plain_files(spark, path):
        return spark.read.load(filesystem.escape_glob(path), "parquet", schema)
    return replace(Table.open(spark, path), schema=schema).read()


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    checkpoint_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the rows that ``load_table`` reads and all later appends, tracking progress in ``checkpoint_dir``.

    A stream cannot retract rows, so it is pinned to its initial table version and fails if that version is replaced.
    """
    stream_df = stream_parquet(spark, path, schema, bytes_per_batch)
    if _contains_plain_files(spark, path):
        return stream_df
    table = Table.open(spark, path)
    if table.keys:
        raise ValueError(
            f"The rows of {path} replace one another, so it cannot be read as a stream"
        )
    pinned_version = int(
        filesystem.get_or_record_value(
            spark, checkpoint_dir, "source-version", str(table.commits().start)
        )
    )
    error_message = (
        f"{path} was replaced after this stream began; start it afresh in a new folder"
    )
    if table.version() > pinned_version:
        raise RuntimeError(error_message)
    version = regexp_extract(
        "_metadata.file_path", r".*/version-(\d+)/commit=", 1
    ).try_cast("bigint")
    # A folder that is currently empty may later receive plain, unversioned files.
    is_current = coalesce(version == pinned_version, lit(not table.exists()))
    return stream_df.filter(
        when(version > pinned_version, raise_error(error_message)).otherwise(is_current)
    )


def _contains_plain_files(spark: SparkSession, path: str) -> bool:
    if filesystem.is_file(spark, path):
        return True
    return (
        bool(filesystem.find_last_path(spark, path, "[^_.]*"))
        and not Table(spark, path).exists()
    )


def _format_version_name(version: int) -> str:
    return f"version-{version:010d}"


def _place(version: int, commit_number: int) -> str:
    return f"{_format_version_name(version)}/commit={commit_number}"
