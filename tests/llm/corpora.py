"""Builders for small synthetic test corpora."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import deliver, frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "xa": "ka ri to mu ne sha lo".split(),
    "xb": "brü ch ein ung st ver pf".split(),
    "xc": "да ни ко ст ры ле".split(),
}
# Names that the operators use for their output and internal columns.
CONFLICTING_COLUMNS = """key rows copies document piece length size label mask fingerprint rank draw score spans sketch
    population offset sequence_id payload digest vector block target _node _listed _uses _range""".split()


def generate_text(rng: Random, num_words: int, lang: str = "xa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, each optionally followed by a language and a source."""
    padded_rows = ([*row, None, None][:4] for row in rows)
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank, non-ASCII and very long texts, and duplicate rows and ids."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None, "xa", "web"),
        (2, "", "xa", None),
        (3, " \t\r\n\x0b\x0c", None, "web"),
        (4, "12 + 34", "xa", "web"),
        (5, "KÁri\u00a0to 😀 mu\x00ne\u3000 İlo", "xa", "books"),
        (6, generate_text(rng, 60_000), "xa", "books"),
        (7, duplicate_text, "xa", "web"),
        (7, duplicate_text, "xa", "web"),
        (7, generate_text(rng, 30, "xb"), "xb", "web"),
        (None, duplicate_text, None, None),
        (None, generate_text(rng, 25), "xa", "web"),
        (None, None, None, None),
        (-(2**63), "ka", "xa", "web"),
        (2**63 - 1, "ka ri", "xa", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        deliver(df, data_dir / f"{name}.parquet")
    return str(data_dir)


def sort_rows(rows: Iterable) -> list:
    """Return the rows as tuples in a null-safe sort order, for comparing them as multisets."""
    return sorted(map(tuple, rows), key=repr)
