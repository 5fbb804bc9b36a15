"""Test sources and sinks against real files. Edge-case and malformed contents are synthetic."""

import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sluicebox import storage
from sluicebox.operators.dedupe import keep_last
from sluicebox.operators.documents import TEXT
from sluicebox.plans.files.landed import build_validation_report
from sluicebox.session import configure
from sluicebox.sinks import incremental
from sluicebox.sinks.incremental import BatchTable, DailyTable, MergedTable
from sluicebox.sinks.output import Output
from sluicebox.sources import delimited, files, pages
from tests.support import plain
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    "csv", [files.SEMICOLON, files.QUOTE_ALL, files.CsvFormat("|")]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, csv):
    rng = random.Random(5)
    tokens = [
        *' \t\r\n";,|\\#\x00\x1a\xa0é🙂a',
        "\r\n",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in "ab")
        for _ in range(5_000)
    ]
    written_df = Output(spark, str(tmp_path)).csv(
        spark.createDataFrame(rows, "a string, b string"), "t", csv
    )
    assert_rows_equal(written_df, rows)


def test_single_column_csv_counts_empty_rows_as_records(spark, tmp_path):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "a string")
    assert Output(spark, str(tmp_path)).validated_csv(df, "t") == 3


def test_parse_files_matches_reference_parser(spark):
    rng = random.Random(6)
    tokens = [*';;,\t|""""\n\r a', "\r\n", "🙂"]
    raw_files = [
        {
            "content": "".join(rng.choices(tokens, k=rng.randint(0, 14))),
            "folder": folder,
        }
        for folder in ("other", "chamados", "produtos", "dump")
        for _ in range(2_000)
    ]
    raw_files.append(
        {"content": 'a;"' + 'x""\n' * 200_000 + '"' + ";y" * 50_000, "folder": "other"}
    )
    parsed_rows = delimited.parse_files(spark.createDataFrame(raw_files)).collect()
    assert [row.records for row in parsed_rows] == list(
        map(plain.file_records, raw_files)
    )


def test_read_csv_supports_globs_with_explicit_or_inferred_schema(spark, tmp_path):
    contents = {
        "p1.csv": 'id,note\n1,"a\nb"\n',
        "p2.csv": "id,note\n2,\n",
        "x.csv": "id\n3\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    path = f"{tmp_path}/p*.csv"
    csv = files.CsvFormat(",")
    assert_rows_equal(files.read_csv(spark, path, csv), [("1", "a\nb"), ("2", None)])
    assert_rows_equal(
        files.read_csv(spark, path, csv, "id int, note string"),
        [(1, "a\nb"), (2, None)],
    )
    assert files.read_csv(spark, path, csv, detect_types=True).dtypes[0] == (
        "id",
        "int",
    )


def test_records_with_wrong_field_count_fail_validation(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "t.csv").write_text("a;b;c\n1;2\n1;2;3\n1;2;3;4\n")
    with pytest.raises(ValueError, match="2 of 3 records"):
        files.validate_csv(spark, str(tmp_path / "a b+c"), ["a", "b", "c"])
    report_df = build_validation_report(
        files.read_whole_files(spark, str(tmp_path))
    ).drop("file_id")
    assert_rows_equal(report_df, [("a b+c", 3, 4, 1, 1, [2, 4], False)])


def test_saved_responses_are_read_as_pages(spark, tmp_path):
    (tmp_path / "cards").mkdir()
    (tmp_path / "cards" / "1.json").write_text(
        json.dumps({"cards": [None, {"id": 5}]}, indent=2)
    )
    (tmp_path / "cards" / "2.json").write_text('{"cards": [{"id"')
    records_df = pages.records(
        pages.read_page_files(spark, str(tmp_path)), ["cards"], {"id": TEXT}
    )
    assert_rows_equal(
        records_df.select("file_name", "pos", "record.id"), [("1.json", 2, "5")]
    )


def test_first_record_path_containing_an_array_is_used(spark):
    bodies = [
        '{"data": 1, "list": [{}]}',
        '{"data": [], "list": [{}]}',
        "[{}, 2, {}]",
        "{}",
    ]
    schema = "endpoint string, http_status int, body string"
    pages_df = spark.createDataFrame([("any", 200, body) for body in bodies], schema)
    envelopes = {"any": pages.Envelope(("data", "list", pages.ROOT_RECORD_PATH))}
    parsed_df = pages.parse_pages(
        pages.flatten_pages(pages_df, envelopes), {}, envelopes
    )
    sizes_df = parsed_df.select("body", F.array_size("elements"), F.array_size("flat"))
    assert_rows_equal(
        sizes_df, [(body, size, size) for body, size in zip(bodies, [1, 0, 3, None])]
    )


def test_output_directory_prevents_path_traversal_in_table_names(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("stays")
    output_dir = Output(spark, str(tmp_path / "out"))
    for name in ("..", "", "../precious.txt"):
        output_dir.table(spark.range(1), name)
    assert (tmp_path / "precious.txt").read_text() == "stays"
    assert len(output_dir.tables()) == 3


@pytest.mark.parametrize("publish", [Output.publish, Output.publish_csv])
def test_saved_ddl_recreates_published_table(spark, tmp_path, publish):
    rows = [("a", 'two\nlines; "quoted"')]
    publish(
        Output(spark, str(tmp_path)),
        spark.createDataFrame(rows, ["id", "a note"]),
        "notes",
    )
    spark.sql("DROP TABLE notes")
    spark.sql((tmp_path / "notes.sql").read_text())
    assert_rows_equal(spark.table("notes"), rows)


def test_uncommitted_batch_is_ignored_on_read_and_rewritten_on_retry(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(2), 1)
    table.append(spark.range(5), 2)
    (tmp_path / "_batch=2" / "_SUCCESS").unlink()
    assert table.batches() == [1] and table.read().count() == 2
    for batch_id in (1, 2):
        table.append(spark.range(7, 8), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,), (7,)])


def latest_versions(df):
    return keep_last(df, ["key"], ["version"])


def test_small_upsert_does_not_merge_or_rewrite_full_snapshot(spark, tmp_path):
    merge_row_counts = []

    def count_and_merge(df):
        merge_row_counts.append(df.count())
        return latest_versions(df)

    source_df = spark.range(50_000).selectExpr("id AS key", "0 AS version")
    table = MergedTable(
        spark, str(tmp_path), source_df.schema, ["key"], count_and_merge, 1
    )
    table.upsert(source_df, 1)
    table.upsert(source_df.filter("key < 3").withColumn("version", F.lit(1)), 2)
    assert_rows_equal(table.read().groupBy("version").count(), [(0, 49_997), (1, 3)])
    assert merge_row_counts == [50_000, 3, 6]
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["_batch=1"]


def test_write_attempts_are_bounded_when_all_partitions_fail(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_FAILED_WRITES", 4)
    failing_df = spark.range(40).selectExpr(
        "id", "raise_error(string(id)) IS NULL AS value"
    )
    (tmp_path / "file").write_text("not a folder")
    for target, expected_failures in (("file/table", 2), ("table", 5)):
        caplog.clear()
        assert incremental.replace_partitions(
            failing_df, str(tmp_path / target), "id"
        ) == list(range(40))
        assert caplog.text.count("could not write to") == expected_failures


def test_read_csv_strict_validates_records_when_selecting_column_subset(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text("a;b\n1;2\n1;2;3\n")
    with pytest.raises(incremental.JOB_ERRORS, match="does not match the header"):
        files.read_csv_strict(spark, str(tmp_path), ["a", "b"]).select("b").collect()


def test_upserts_merge_across_compactions(spark, tmp_path):
    versions_df = spark.createDataFrame(
        [(n % 3, 7 * n % 10, n) for n in range(10)], "key int, version int, step int"
    )
    table = MergedTable(
        spark, str(tmp_path), versions_df.schema, ["key"], latest_versions, 2
    )
    for batch_id in range(5):
        table.upsert(versions_df.filter(F.col("step") % 5 == batch_id), batch_id)
    assert table.progress() == 4
    assert_rows_equal(
        table.read(), keep_last(versions_df, ["key"], ["version"]).collect()
    )


def test_failed_daily_partition_does_not_block_other_partitions(spark, tmp_path):
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    df = spark.createDataFrame(
        zip(["1", "not a number", "3"], days), "clicks string, day date"
    )
    table = DailyTable(spark, str(tmp_path), "day")
    failing_df = df.withColumn(
        "clicks", F.to_number("clicks", F.lit("9")).cast("string")
    )
    assert table.load(failing_df, days) == [days[1]]
    assert table.done_days() == {days[0], days[2]}

    assert table.load(df.withColumn("clicks", F.lit("new")), days) == []
    assert_rows_equal(table.read(df.schema), zip(["1", "new", "3"], days))


def test_intermediate_results_are_stored_under_shared_root(spark):
    root = Path(urlparse(storage.get_shared_root(spark)).path)
    (materialized_file,) = storage.materialize(
        spark.range(1, numPartitions=1)
    ).inputFiles()
    assert root in Path(urlparse(materialized_file).path).parents

    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert_rows_equal(storage.checkpoint(spark.range(1)), [(0,)])
    assert (
        checkpoint_dir.is_relative_to(root)
        and set(checkpoint_dir.iterdir()) - existing_checkpoints
    )


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(KeyError), storage.cached(spark.range(3)) as df:
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_configure_preserves_user_session_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "20000")
    configure(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "20000"
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://host/shared/"}
    )
    assert storage.get_shared_root(configured_session) == "hdfs://host/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
