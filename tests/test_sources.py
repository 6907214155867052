"""Tests for file, folder and table sources. All test data, including malformed text, is synthetic."""

import itertools
from contextlib import ExitStack
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tallyworks.plans.workspace import (
    Workspace,
    materialize,
    materialized,
    new_scratch_path,
)
from tallyworks.sales.loading import data_lines
from tallyworks.session import default_settings, session_settings, get_unset_defaults
from tallyworks.sources import objects
from tallyworks.sources.csv_files import read_csv, stream_export, write_csv
from tallyworks.sources.folders import Folder
from tallyworks.sources.named_tables import register_external_table
from tallyworks.sources.registry import get_latest_schema
from tallyworks.sources.text_lines import (
    assign_line_numbers,
    add_line_positions,
    stream_text,
)
from tallyworks.sources.topics import FolderTopic, KafkaTopic, from_kafka_columns
from tallyworks.sources.upsert_table import UpsertTable
from tallyworks.streaming.replay import split_by_range
from tallyworks.streaming.runner import run_stream
from tests.awkward_rows import REGISTRY
from tests.support import assert_same_rows, get_executed_plan, create_df


def test_csv_round_trip_preserves_short_strings(spark, tmp_path):
    alphabet = ["a", '"', ",", "\n", "\r", " ", "\\", "\0", "#", "\ufeff", "😀"]
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    schema = "first string, number int, last string"
    write_csv(create_df(spark, rows, schema), f"{tmp_path}/export")
    assert_same_rows(read_csv(spark, f"{tmp_path}/export", schema), rows)


def test_csv_is_read_by_position_and_keeps_malformed_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text('B,A\n1,"x,y"\nEC2 5NT,z\n3\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path), "a int, b string"),
        [(1, "x,y"), (None, "z"), (3, None)],
    )
    assert read_csv(spark, str(tmp_path), "a int, b string", quote="").first().b == '"x'


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a,b\r\nx,1\r\ny,2\r\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), "a string, b int"), [("x", 1), ("y", 2)]
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "long one+50%.csv": [f"line {n}" if n % 7 else "" for n in range(900)],
        "b.csv": ["", "only"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("".join(f"{line}\n" for line in lines))
    numbered_rows = []
    data_rows = []
    plans = []
    splits = set()

    def collect_batch(batch_df, _batch_id):
        splits.update(batch_df.select("split_start").collect())
        numbered_rows.extend(
            assign_line_numbers(materialize(add_line_positions(batch_df))).collect()
        )
        data_rows.extend(data_lines(batch_df).select("line_text").collect())
        plans.append(get_executed_plan(data_lines(batch_df)))

    conf = {
        "files.maxPartitionBytes": "1000",
        "files.openCostInBytes": "1",
        "execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in conf.items()}
    ):
        run_stream(
            spark,
            stream_text(spark, f"{tmp_path}/in").writeStream.foreachBatch(
                collect_batch
            ),
            f"{tmp_path}/progress",
        )
    assert len(splits) > 3
    assert_same_rows(
        numbered_rows,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )
    assert_same_rows(
        data_rows, [(line,) for lines in files.values() for line in lines[1:]]
    )
    assert [(plan.count("Scan"), plan.count("Exchange")) for plan in plans] == [(1, 0)]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_large_export_file_is_distributed_across_partitions(
    spark, tmp_path, line_breaks
):
    rows = [(n, f"a,\n{n}" if line_breaks else f"a,{n}") for n in range(2000)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "all.csv").write_text(
        "n,text\n" + "".join(f'{n},"{text}"\n' for n, text in rows)
    )
    stream_df = stream_export(
        spark, f"{tmp_path}/in", "n int, text string", line_breaks
    )
    writer = stream_df.withColumn("task", spark_partition_id()).writeStream.option(
        "path", f"{tmp_path}/out"
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        run_stream(spark, writer, f"{tmp_path}/progress")
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df.drop("task"), rows)
    assert output_df.select("task").distinct().count() >= 4


def summed(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("max_pending", [0, 2])
def test_upsert_is_idempotent_and_removes_old_versions(spark, tmp_path, max_pending):
    schema = "key int, amount bigint"
    table = UpsertTable(spark, str(tmp_path), schema, summed, max_pending)
    assert table.read().count() == 0
    for batch_id in range(8):
        changes_df = create_df(spark, [(0, 1), (batch_id + 1, 5)], schema)
        previous_df = table.read()
        assert table.upsert(changes_df, batch_id)
        assert not table.upsert(changes_df, batch_id)
        assert previous_df.filter("key > 0").count() == batch_id
        assert_same_rows(
            table.read(),
            [(0, batch_id + 1), *((key + 1, 5) for key in range(batch_id + 1))],
        )
    assert len(Folder(spark, str(tmp_path)).names()) <= 2 * (max_pending + 1)


def test_failed_upsert_preserves_latest_version_and_can_be_retried(spark, tmp_path):
    schema = "key int, amount bigint"
    changes_df = create_df(spark, [(1, 1)], schema)
    UpsertTable(spark, str(tmp_path), schema, summed).upsert(changes_df, 0)
    table = UpsertTable(spark, str(tmp_path), schema, summed)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            changes_df.repartition(2).filter(raise_error(lit("stopped")).isNull()), 1
        )
    assert_same_rows(table.read(), [(1, 1)])
    for batch_id in (1, 2, 3):
        table.upsert(changes_df, batch_id)
    assert_same_rows(table.read(), [(1, 4)])
    assert (
        tmp_path / "000000000000.full"
    ).exists(), "a writer removes only versions of its own"
    assert [Path(path).name for path in table.superseded()] == [
        "000000000000.full",
        "000000000002.full",
    ]


def test_archive_files_never_overwrites_and_skips_modified_files(spark, tmp_path):
    landing = tmp_path / "in box"
    archive = tmp_path / "archive"
    for path, body in {
        "a.json": "new",
        "sub/a.json": "nested",
        "b 50%.json": "b",
        "c.json": "c",
    }.items():
        (landing / path).parent.mkdir(exist_ok=True)
        (landing / path).write_text(body)
    archive.mkdir()
    (archive / "a.json").write_text("old")
    with Workspace(spark) as workspace:
        files_df = workspace.result(
            objects.read_files(
                objects.list_files(spark, workspace, str(landing), ".json"),
                str(landing),
            )
        )
    (landing / "c.json").write_text("rewritten")

    assert objects.archive_files(files_df, str(landing), str(archive)) == 3
    assert objects.archive_files(files_df, str(landing), str(archive)) == 0
    assert sorted(path.read_text() for path in archive.glob("*.json")) == [
        "b",
        "nested",
        "new",
        "old",
    ]
    assert (landing / "c.json").exists()


def test_get_latest_schema_selects_by_version_not_id(spark):
    registry_df = create_df(spark, REGISTRY, "schema_registry")
    assert get_latest_schema(registry_df, "takeaway-value").version == 10
    with pytest.raises(LookupError):
        get_latest_schema(registry_df, "unknown")


def test_folder_topic_deduplicates_deliveries_and_assigns_increasing_offsets(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    for delivery_id in ("first", "second"):
        rows = [(bytes([n]), delivery_id.encode()) for n in range(40)]
        messages_df = create_df(spark, rows, "msg_key binary, msg_value binary")
        assert topic.send(messages_df, delivery_id)
        assert not topic.send(messages_df, delivery_id)
    records = topic.read(spark).orderBy("msg_offset").collect()
    assert [record.msg_value for record in records] == [b"first"] * 40 + [
        b"second"
    ] * 40
    assert len({record.msg_offset for record in records}) == 80
    assert len({(record.msg_key, record.partition_id) for record in records}) == 40
    assert {record.partition_id for record in records} == {0, 1, 2}


def test_kafka_records_are_mapped_to_topic_schema(spark):
    sent_at = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_columns(
        create_df(spark, [(b"k", b"v", "orders", 2, 9, sent_at)], schema)
    )
    assert records_df.dtypes == create_df(spark, [], "order_topic").dtypes
    assert_same_rows(records_df, [(9, 2, datetime(2024, 1, 1, 12), b"k", b"v")])


def test_kafka_topic_repr_omits_credentials():
    # Dummy password, not a real credential.
    assert "not-a-secret" not in repr(
        KafkaTopic("orders", {"kafka.ssl.key.password": "not-a-secret"})
    )


def test_split_by_range_returns_each_row_once_in_order(spark):
    positions = [-5, -5, 0, 1, 2, 7, 100]
    batches = split_by_range(
        create_df(spark, [(n,) for n in positions], "n bigint"), col("n"), 30
    )
    assert [
        row.n for batch_df in batches for row in batch_df.orderBy("n").collect()
    ] == positions


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and df.count() == 3
        )
    assert not path.parent.exists()


def test_workspace_removes_intermediate_tables_and_keeps_result(spark):
    with Workspace(spark) as workspace:
        tables = [
            workspace.store(spark.range(3)),
            workspace.store(spark.range(4)),
            workspace.result(spark.range(5)),
        ]
        paths = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
        workspace.release(tables[0], tables[2])
        assert [path.exists() for path in paths] == [False, True, True]
    assert [path.exists() for path in paths] == [False, False, True]


def test_register_external_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="managed"):
        register_external_table(
            spark, "someone_elses", str(tmp_path), spark.range(1).schema
        )
    assert spark.table("someone_elses").count() == 3


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_defaults_do_not_override_session_config_and_are_reverted(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session_settings(spark, get_unset_defaults(spark, defaults)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_default_stays_set_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_settings(spark, {key: "5", "spark.sql.shuffle.partitions": "99"}):
            stack.enter_context(default_settings(spark, {key: "5"}))
            assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
