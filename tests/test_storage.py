"""Tests for file I/O, CSV extracts, batch tables and scratch space. Edge-case text is synthetic."""

import json
import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from region_risk.errors import MissingInputError, NotEnoughDataError
from region_risk.session import run_concurrently
from region_risk.sources import files
from region_risk.sources.batches import BatchTable, UpsertTable
from region_risk.sources.extracts import read_extracts
from region_risk.sources.paths import exists
from region_risk.sources.scratch import materialize, own_scratch, new_scratch_path
from tests.comparing import assert_rows_equal


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "é",
        "高",
        "x",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(600)]
    rows = [*zip(texts, reversed(texts)), (None, "only second"), ("only first", None)]
    path = str(tmp_path / "odd [name].csv")
    files.write_csv(table("a string, b string", rows), path)
    assert_rows_equal(files.read_csv(spark, path, "a string, b string"), rows)


def test_csv_columns_are_matched_by_name_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        " N ,extra,WEEK\n3.0,x,2026-01-03 00:00:00\nbad,,soon\n"
    )
    df = files.read_csv(spark, str(tmp_path / "t.csv"), "week date, n int")
    assert_rows_equal(
        df.select("week", "n", "extra"),
        [(date(2026, 1, 3), 3, "x"), (None, None, None)],
    )


def test_jsonl_writes_explicit_nulls_and_unescaped_unicode(table, tmp_path):
    row = "Côte 高", date(2026, 1, 3), None, float("nan")
    files.write_jsonl(
        table("name string, week date, a double, b double", [row]), str(tmp_path)
    )
    text = "".join(part.read_text("utf-8") for part in tmp_path.glob("*.json"))
    assert "Côte 高" in text
    assert json.loads(text) == {
        "name": "Côte 高",
        "week": "2026-01-03",
        "a": None,
        "b": None,
    }


def test_parquet_write_casts_week_to_date_and_overwrites_output(spark, table, tmp_path):
    for day in (2, 3):
        df = table("week timestamp_ntz", [(datetime(2026, 1, day, 16),)])
        files.write_parquet(df, str(tmp_path))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(date(2026, 1, 3),)])


def test_empty_partitioned_table_preserves_columns(workspace, table):
    workspace.store_merged(table("country string, week date, n int", []))
    assert (
        workspace.merged().columns == ["country", "week", "n"]
        and workspace.merged().isEmpty()
    )


@pytest.mark.parametrize("name", ["series.parquet", "forecast.csv"])
def test_failed_write_preserves_previous_output(spark, tmp_path, name):
    write = files.write_csv if name.endswith(".csv") else files.write_parquet
    path = str(tmp_path / name)
    df = spark.range(100, numPartitions=4)
    write(df.limit(1), path)
    with pytest.raises(Exception, match="is not true"):
        write(df.filter(assert_true(col("id") < 90).isNull()), path)
    assert_rows_equal(
        files.read_first_available(spark, path, schema="id bigint"), [(0,)]
    )
    assert not any((tmp_path / "_superseded").iterdir())

    write(df, path)
    (superseded_path,) = (tmp_path / "_superseded").glob(f"*/{name}")
    for output_path, n_rows in ((path, 100), (str(superseded_path), 1)):
        assert (
            files.read_first_available(spark, output_path, schema="id bigint").count()
            == n_rows
        )


def test_missing_empty_and_uncommitted_sources_are_skipped(spark, tmp_path):
    (tmp_path / "empty.parquet").touch()
    (tmp_path / "begun.parquet" / "_temporary").mkdir(parents=True)
    (tmp_path / "begun.parquet" / "_temporary" / "part").write_text("unfinished")
    (tmp_path / "begun.parquet" / "part-0.parquet").write_text("one task of many")
    (tmp_path / "last.csv").write_text("n\n7\n")
    names = ["absent.parquet", "empty.parquet", "begun.parquet", "last.csv"]
    paths = [str(tmp_path / name) for name in names]
    assert_rows_equal(files.read_first_available(spark, *paths, schema="n int"), [(7,)])
    with pytest.raises(MissingInputError, match="absent.parquet"):
        files.read_first_available(spark, *paths[:3], schema="n int")


def test_extract_columns_are_mapped_by_per_file_header(spark, tmp_path):
    (tmp_path / "deep er").mkdir()
    (tmp_path / "plain.csv").write_text('a,b,notes\n1,2,"x\ny"\n1,2,\n')
    messy_csv = '\ufeff B ,"no,te",A,a\r\n 4,,NA,9\r\n5\r\n'
    (tmp_path / "deep er" / "é 100%+.csv").write_text(messy_csv, "utf-8")
    (tmp_path / "short.csv").write_text("a,notes\n1,2\n")
    extracts_df, skipped_df = read_extracts(
        spark, str(tmp_path), required=["a", "b"], optional=["notes"]
    )
    assert_rows_equal(
        extracts_df,
        [("x\ny", "1", "2"), (None, "1", "2"), (None, "NA", " 4"), (None, None, "5")],
    )
    assert [
        (row.file.rpartition("/")[2], row.missing_columns)
        for row in skipped_df.collect()
    ] == [("short.csv", "b")]
    with pytest.raises(NotEnoughDataError):
        read_extracts(spark, str(tmp_path), required=["a", "z"])


def test_uncommitted_batch_is_ignored_and_rewrite_replaces_batch(
    spark, table, tmp_path
):
    log = BatchTable(spark, str(tmp_path), "n int")
    assert log.history().isEmpty()
    log.append(table("n int", [(1,)]))
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_text("cut off")
    assert_rows_equal(log.history(), [(1,)])
    log.append(table("n int", [(2,)]))
    log.write(table("n int", [(3,)]), batch=1)
    assert_rows_equal(log.history(), [(1,), (3,)])


def test_upsert_reads_are_consistent_across_snapshots(spark, table, tmp_path):
    schema = "key string, n int"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for n, key in enumerate("abacb"):
        upsert_table.append(table(schema, [(key, n)]))
    assert_rows_equal(upsert_table.current(), [("a", 2), ("b", 4), ("c", 3)])
    assert_rows_equal(upsert_table.current(before=3), [("a", 2), ("b", 1)])
    assert_rows_equal(
        upsert_table.current(among=table("key string", [("a",), ("a",)])), [("a", 2)]
    )
    input_dirs = {path.split("/")[-2] for path in upsert_table.current().inputFiles()}
    assert input_dirs == {"snapshot=3", "batch=4"}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_deletes_tables_unless_retained(spark):
    with own_scratch(spark) as retain:
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        result_df = retain(intermediate_df)
        intermediate_files = intermediate_df.inputFiles()
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )
    assert result_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
