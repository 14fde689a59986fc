"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from region_risk import cli
from region_risk.schemas import INCIDENT_COLUMNS
from tests.building import make_incident, saturday, snapshot_name, make_workbook


@pytest.fixture
def run(spark, monkeypatch, capsys, workspace, small_tables):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        exit_code = cli.main(
            [*args, "--workspace", workspace.root, "--tables", small_tables]
        )
        captured = capsys.readouterr()
        return json.loads(captured.out) if exit_code == 0 else captured.err

    return run_command


def test_stages_run_individually_on_local_directories(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    content = make_workbook(
        [make_incident(saturday(n), admin1='A, "b"') for n in (0, 0, 1)]
    )
    (tmp_path / "inbox" / snapshot_name("North", saturday(1))).write_bytes(content)
    folder_args = "--incoming", str(tmp_path / "inbox"), "--raw", str(tmp_path / "raw")
    assert run("sync", *folder_args)["n_copied"] == 1
    assert run("ingest", *folder_args)["last_week"] == "2025-11-08"
    assert run("quarantine", *folder_args)["n_sound"] == 3
    assert run("clean") == {"n_rows": 3}
    assert run("panel")["n_rows"] == 2
    assert run("signals") == {"n_appended": 2, "n_left": 0}
    assert run("merge", "--rename")["missing_by_week"] == []
    assert run("add-topic", "floods")["n_added"] == 0
    assert run("export-csv") == {"n_panel_rows": 2}
    assert run("merge-csv") == {"n_rows": 2, "n_matched": 2}
    assert run("reports")["newest_with_lat"] == 1
    assert run("demo") == {"n_rows": 2}
    dashboard = run("dashboard", "--week-index", "1", "--search", "^nor")
    assert (
        dashboard["kpis"][0]["n_regions"],
        dashboard["top_regions"][0]["severity"],
    ) == (1, "none")
    assert "a split needs 5" in run("train")


def test_csv_extracts_support_custom_week_format(run, tmp_path):
    lines = [INCIDENT_COLUMNS] + [
        [week] for week in ("01-November-2025", "2025-11-08", "soon")
    ]
    (tmp_path / "extracts").mkdir()
    (tmp_path / "extracts" / "north.csv").write_text("\n".join(map(",".join, lines)))
    extract_args = "--extracts", str(tmp_path / "extracts")
    assert run("clean", *extract_args, "--week-format", "dd-MMMM-yyyy") == {"n_rows": 2}


def test_batch_and_streaming_queries_write_output(spark, run, tmp_path):
    batch_path = str(tmp_path / "batch.jsonl")
    stream_path = str(tmp_path / "streamed")
    assert run("query", "dedupe_signals_keep_last", "--output", batch_path) == {
        "output": batch_path
    }
    run("stream", "current-signals", "--output", stream_path)
    assert (
        spark.read.text(batch_path).count()
        == spark.read.parquet(stream_path).count()
        > 0
    )


def test_query_applies_model_settings_and_cleans_up_checkpoints(spark, run, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    output_path = str(tmp_path / "importance")
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    run(
        "query",
        "feature_importance",
        "--iterations",
        "2",
        "--depth",
        "1",
        "--output",
        output_path,
    )
    assert (
        sum(row.importance for row in spark.read.parquet(output_path).collect())
        == 3 * 2
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_invalid_usage_prints_helpful_errors(run):
    assert "build_panel" in run("query", "no_such_query")
    assert "no data at" in run("forecast")
    assert "needs --raw" in run("sync", "--incoming", "somewhere")
