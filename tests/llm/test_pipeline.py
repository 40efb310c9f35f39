"""Tests that the output of each corpus pipeline stage propagates to the packed result."""

import zlib
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, prepare, run
from sluicebox.cli import run_command
from sluicebox.llm.tables import read_corpus_table
from sluicebox.scratch import store
from sluicebox.sources.tables import Table, load_table
from tests.helpers import frail
from tests.llm.corpora import (
    write_tables,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = Random(22)
    clean_rows = [
        (i, generate_text(rng, 400, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["xa", "xb"] * 30, 100)
    ]
    base_text = generate_text(rng, 4000)
    dirty_rows = [
        (200, base_text, "xa", "s0"),
        (201, base_text.upper(), "xa", "s1"),
        (202, f"{base_text} karito", "xa", "s2"),
        # This token is fake.
        (
            203,
            f"{generate_text(rng, 300)} token = made-up-for-the-test mune",
            "xa",
            "s0",
        ),
        (204, "これはどの言語にも似ていない", None, "s0"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    )
    data_dir = write_tables(tmp_path, documents=docs_df)
    input_dtypes = docs_df.dtypes
    outputs = []
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        outputs.append(docs_df.collect())
    identified, deduplicated, redacted, mixed, _ = id_counts = [
        Counter(row.doc_id for row in rows) for rows in outputs
    ]

    assert not {1, 2, 3, 4, 204} & set(identified) and all(
        row[0] in deduplicated for row in clean_rows
    )
    assert (
        identified - deduplicated == Counter([7, None, 201, 202])
        and redacted == deduplicated
    )
    (changed,) = {(row.text, row.n_chars) for row in outputs[2]} - {
        (row.text, row.n_chars) for row in outputs[1]
    }
    assert changed[0].endswith(" [REDACTED] mune") and changed[1] == len(changed[0])
    assert set(mixed) <= set(redacted) and mixed != redacted
    assert (
        Counter(row.doc_id for row in outputs[4] if row.piece == 0) == mixed
        and id_counts[4][6] > mixed[6]
    )
    assert sort_rows(run(spark, data_dir).collect()) == sort_rows(outputs[4])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_output_is_unchanged_by_task_retries(spark, tables, name, stage):
    docs_df = read_corpus_table(spark, tables, "documents")
    assert sort_rows(stage(spark, frail(docs_df), tables).collect()) == sort_rows(
        stage(spark, docs_df, tables).collect()
    )


def test_prepared_sequences_match_packing_layout(spark, tmp_path):
    rng = Random(23)
    rows = [
        *make_edge_case_rows(),
        *((i, generate_text(rng, 5 * i), "xa", f"s{i % 2}") for i in range(20, 60)),
    ]
    data_dir = write_tables(tmp_path, documents=documents(spark, rows))
    output_dir = str(tmp_path / "out")
    run_command(prepare, [data_dir, output_dir])

    pieces = [
        (
            row.sequence_id,
            offset,
            length,
            doc_id,
            start,
            zlib.crc32(row.ids[4 * offset :][: 4 * length]),
        )
        for row in load_table(spark, f"{output_dir}/sequences").collect()
        for offset, length, doc_id, start in row.segments
    ]
    layout_df = run(spark, data_dir).select(
        "sequence_id", "offset", "length", "doc_id", "start", "ids_crc32"
    )
    assert sort_rows(pieces) == sort_rows(layout_df.collect())
    report = dict(
        load_table(spark, f"{output_dir}/report")
        .groupBy("stage")
        .sum("documents")
        .collect()
    )
    stage_counts = {
        name: load_table(spark, f"{output_dir}/{name}").count()
        for name, _ in STAGES[:-1]
    }
    assert report == {"input": len(rows), **stage_counts}


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    calls, failing_stages = [], set()

    def make_stub_stage(name: str):
        def stage(spark, docs_df, data_dir):
            calls.append(name)
            if name in failing_stages:
                raise RuntimeError(name)
            return docs_df

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*map(make_stub_stage, "abc"), STAGES[-1]]
    )
    data_dir = write_tables(tmp_path, documents=documents(spark, [(1, "ka ri")]))
    output_dir = str(tmp_path / "out")
    prepare(spark, data_dir, output_dir, resume=True)
    failing_stages.add("b")
    with pytest.raises(RuntimeError):
        prepare(spark, data_dir, output_dir)
    failing_stages.clear()
    prepare(spark, data_dir, output_dir, resume=True)
    prepare(spark, data_dir, output_dir, resume=True)
    assert (
        calls == [*"abc", *"ab", *"bc"]
        and Table(spark, f"{output_dir}/sequences").version() == 2
    )


def test_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=documents(spark, []))
    output_dir = str(tmp_path / "out")
    assert run(spark, data_dir).collect() == []
    prepare(spark, data_dir, output_dir)
    assert (
        load_table(spark, f"{output_dir}/sequences").collect()
        == load_table(spark, f"{output_dir}/report").collect()
        == []
    )
