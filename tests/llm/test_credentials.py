"""Tests for secret detection and redaction, using Python regexes as the reference. All credentials are fake."""

import hashlib
import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from sluicebox.llm import queries
from sluicebox.llm.credentials import (
    find_credential_links,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import get_physical_plan, run_sql
from tests.llm.corpora import (
    write_tables,
    sort_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
ACCESS_ID = "AKIA" + "MADEUP" * 3
FAKE_SECRET = "MadeUp0" * 6


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(count: int) -> list[str]:
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "\u017fecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "😀",
        "é",
        "\ufeff",
        "x",
        "AKIA",
        "MADEUP0",
        "0123abcd",
        "00000000",
        "user=ann ",
        "10.0.0.1",
        "\n\n",
    ]
    rng = Random(6)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(count)]


def assert_findings(spark, data_dir: str) -> None:
    expected = []
    for row in run_sql(data_dir, "SELECT doc_id, text FROM documents"):
        spans = find_high_confidence_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = [
        (
            *fields,
            ",".join(span for span in spans.split(",") if span.split(":")[0] in RULES),
        )
        for *fields, spans in queries.secret_findings(spark, data_dir).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_high_confidence_spans_match_reference(spark, tables):
    assert_findings(spark, tables)


def test_high_confidence_spans_in_fuzzed_edge_case_and_dense_texts(spark, tmp_path):
    texts = [
        *generate_fuzz_texts(600),
        "token=secret: notasecretvalue",
        "é 0123456789abcdef user=ann " * 20_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts, 100), *make_edge_case_rows()])
    )
    assert_findings(spark, write_tables(tmp_path, documents=docs_df))


def test_low_confidence_spans_require_nearby_complementary_span(spark):
    cases = {
        "pwd=madeup": [],
        "user=ann host=db.example.org": [],
        f"pwd=madeup {FAKE_SECRET}": [],
        "user=ann\npassword=madeup": [
            ("user", "user=ann"),
            ("password", "password=madeup"),
        ],
        "user=ann\n\npassword=madeup": [],
        "user=ann\r\n[other]\r\npassword=madeup": [],
        f"user=ann{' ' * 200}pwd=madeup": [
            ("user", "user=ann"),
            ("password", "pwd=madeup"),
        ],
        f"user=ann{' ' * 201}pwd=madeup": [],
        f"😀 {ACCESS_ID} {FAKE_SECRET}": [
            ("access", ACCESS_ID),
            ("opaque", FAKE_SECRET),
        ],
        f"{ACCESS_ID}\n---\n{FAKE_SECRET}": [("access", ACCESS_ID)],
        f"https://example.org/{FAKE_SECRET}": [],
        "db://ann:madeup@db.example.org/x": [
            ("password", "://ann:madeup"),
            ("endpoint", "@db.example.org"),
        ],
        "192.0.2.1 token=made-up-for-the-test": [
            ("endpoint", "192.0.2.1"),
            ("assign", "token=made-up-for-the-test"),
        ],
    }
    scanned = scan_secrets(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in scanned
    } == cases


@pytest.mark.parametrize("reach", [3, 60])
def test_interval_join_matches_brute_force(spark, reach):
    kinds = {
        "user=ann": "user",
        "pwd=madeup": "password",
        "192.0.2.1": "endpoint",
        FAKE_SECRET: "opaque",
    }
    rng = Random(7)
    text = " ".join(rng.choices([*kinds, "ü", "lorem ipsum", "\n\n"], k=800))
    spans = [
        (kinds[match[0]], *match.span()) for match in re.finditer("|".join(kinds), text)
    ]
    expected = [
        [a, b]
        for a, b in combinations(spans, 2)
        if b[1] - a[2] <= reach
        and "\n\n" not in text[a[2] : b[1]]
        and (a[0] in ("password", "opaque")) != (b[0] in ("password", "opaque"))
    ]
    links = spark.range(1).select(find_credential_links(lit(text), reach)).first()[0]
    assert expected and [list(map(tuple, pair)) for pair in links] == expected


def test_redaction_masks_only_detected_spans(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(generate_fuzz_texts(300), 100), *make_edge_case_rows()]
        )
    )
    expected = []
    for text, spans in scan_secrets(docs_df).select("text", "spans").collect():
        masked_positions = {pos for _, start, end in spans for pos in range(start, end)}
        expected.append(
            text
            and "".join(
                "█" if pos in masked_positions else char
                for pos, char in enumerate(text)
            )
        )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    mask_pattern = re.compile(r"(\[REDACTED\]|█)+")
    assert [
        row.text and mask_pattern.sub("█", row.text) for row in redacted_df.collect()
    ] == [text and mask_pattern.sub("█", text) for text in expected]


def test_scan_runs_once_without_python_udfs_or_shuffle(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(scan_secrets(redact_secrets(docs_df))),
    )
    result_dfs = (
        scan_secrets(docs_df),
        redact_secrets(docs_df),
        queries.secret_findings(spark, tables),
    )
    assert len({get_physical_plan(df).count("AKIA") for df in result_dfs}) == 1


def test_empty_input(spark):
    assert scan_secrets(redact_secrets(documents(spark, []))).collect() == []


def test_detects_single_secret_in_every_format(spark):
    # These credentials are fake.
    separators = [":", "=", '":"', "' = '", " " * 40 + "= "]
    letters = "Xy" * 16
    kinds = dict.fromkeys(
        ["password", "PassWd", "SECRET", "my_token", "apikey", "Api_Key"], "assign"
    )
    kinds |= dict.fromkeys(["pwd", "PASS", "Passphrase"], "password")
    cases = [
        (f"😀{name}{sep}made-up-for-the-test", kind)
        for name, kind in kinds.items()
        for sep in separators
    ]
    cases += [
        (f"{letters[:pos]}7{letters[pos + 1 :]}", "opaque")
        for pos in range(len(letters))
    ]
    docs_df = documents(
        spark, [(doc_id, f"{text} 10.0.0.1") for doc_id, (text, _) in enumerate(cases)]
    )
    actual = [
        [span.kind for span in row.spans] for row in scan_secrets(docs_df).collect()
    ]
    assert actual == [[kind, "endpoint"] for _, kind in cases]
