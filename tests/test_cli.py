"""End-to-end tests of typical CLI workflows on the smallest dataset."""

import json

import pytest

from sluicebox.cli import main
from sluicebox.sources.catalog import read_table, table_path
from sluicebox.sources.csv_files import save_csv
from sluicebox.sources.tables import Table, load_table
from tests.helpers import assert_same_rows


@pytest.fixture
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, small, tmp_path):
    """Return a CLI runner that expands '@name' to an input table path and './name' to a path under tmp_path."""

    def expand_arg(arg: str) -> str:
        return (
            table_path(small, arg[1:])
            if arg.startswith("@")
            else arg.replace("./", f"{tmp_path}/")
        )

    return lambda command: main([expand_arg(arg) for arg in command.split()])


@pytest.fixture
def size(spark, tmp_path):
    return lambda name: load_table(spark, str(tmp_path / name)).count()


def test_logon_commands(run, size):
    run("logons rollup @logon_events ./daily --days 28")
    run("logons learn ./daily ./model")
    run("logons stream-rollup @logon_events ./live")
    run("logons score ./live/daily ./model ./scores")
    assert size("scores") == size("daily") > 0


def test_message_commands(spark, run, size, tmp_path):
    # Synthetic CSV export.
    (tmp_path / "export.csv").write_text(
        "v1,v2,,,\nham,see you\nspam,WIN £5\nham,see you\n", "latin-1"
    )
    run("messages ingest ./ ./ingested")
    run("messages ingest ./ ./ingested")
    run("messages learn ./ingested/raw @lexicon ./model")
    run("messages score ./ingested/raw ./model ./scores")
    run("messages stream-merge ./ingested/raw ./merged")
    assert (size("scores"), size("merged/messages")) == (3, 2)
    assert sorted(
        row.copies for row in load_table(spark, f"{tmp_path}/merged/messages").collect()
    ) == [1, 2]
    run("messages train @sms_messages @lexicon ./trained --version sequence")
    run("messages classify ./trained/model ./ ./classified")
    assert size("classified/scored") == 3


def test_playbook_commands(spark, small, run, size):
    run("playbooks answer @questions @playbooks stand-in ./answers --tasks 2")
    assert size("answers") == read_table(spark, small, "questions").count()
    with pytest.raises(ValueError, match="HTTP address"):
        run("playbooks embed @questions prompt standin ./vectors")


def test_answer_documents_supports_string_ids(spark, run, tmp_path):
    ids = ["pb-9", "twice", None, "pb-10", "twice", {"$oid": "5f"}]
    documents = [
        {"key": key, "incident": str(key), "embedded_response_description": [1] * 64}
        for key in ids
    ]
    (tmp_path / "dump.json").write_text("\n".join(map(json.dumps, documents)))
    run(
        "playbooks answer-documents @questions ./dump.json stand-in ./out --id-field key"
    )
    answers = (
        load_table(spark, f"{tmp_path}/out/answers").filter("status = 'ok'").collect()
    )
    assert {tuple(row.document_ids) for row in answers} == {
        ("pb-10", "pb-9", '{"$oid": "5f"}')
    }
    assert all("incident pb-10 it is" in row.answer for row in answers)
    rejected = load_table(spark, f"{tmp_path}/out/rejected_documents").collect()
    assert sorted(row.reason for row in rejected) == [
        "no_id",
        "repeated_id",
        "repeated_id",
    ]


def test_no_multiline_splits_large_csv_across_tasks(
    spark, small, run, configure, tmp_path
):
    daily_df = read_table(spark, small, "logon_daily")
    csv_path = save_csv(daily_df.coalesce(1), str(tmp_path / "csv"))
    configure("spark.sql.files.maxPartitionBytes", 4000)
    run(f"logons load-csv {csv_path} ./whole")
    run(f"logons load-csv {csv_path} ./split --no-multiline")
    unsplit_df, split_df = (
        load_table(spark, f"{tmp_path}/{name}") for name in ("whole", "split")
    )
    assert len(unsplit_df.inputFiles()) == 1 and len(split_df.inputFiles()) > 3
    assert_same_rows(split_df, unsplit_df)


def test_water_commands(spark, small, run, size, tmp_path):
    csv_path = save_csv(
        read_table(spark, small, "water_samples"), str(tmp_path / "csv")
    )
    run(f"water publish {csv_path} ./topics --first 60")
    run(f"water publish {csv_path} ./topics --first 60")
    run("water clean ./topics ./cleaner --drain")
    run("water load-items ./topics ./items ./loader")
    run("water load-items ./topics ./items ./second-loader")
    run("compact ./items")
    assert (
        size("topics/water_archive")
        == 60
        > size("topics/water_clean")
        == size("items")
        > 0
    )
    assert len(Table.open(spark, str(tmp_path / "items")).live_folders()) == 1


def test_lists_queries_and_runs_query_by_name(small, run, size, capsys):
    run("list-queries")
    assert "sms_class_balance" in capsys.readouterr().out
    run(f"query sms_class_balance {small} --output ./balance")
    assert size("balance") == 2
    with pytest.raises(SystemExit, match="no query 'nonsense'"):
        run(f"query nonsense {small}")
