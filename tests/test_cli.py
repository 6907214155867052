"""Test each CLI subcommand on a few synthetic input files."""

import json
import shlex

import pytest

from tallyworks.cli import main
from tests.awkward_rows import entry, make_playlist_body, sales_line
from tests.support import get_data_file_mtimes


@pytest.fixture
def run(spark, tmp_path, awkward_tables, capsys):
    files = {
        "sales/a.csv": f"header\n{sales_line(1)}\n",
        "desk/agent_logins/a.csv": "header\n1,Ada,7-Jan-24,9:00:00,10:00:00,1:00:00\n",
        "desk/agent_performance/a.csv": "header\n1,1/7/2024,Ada,5,0:01:00,0:09:00,4.5,2\n",
        "export/a.csv": "header\n1,09/03/2024 10:15,Soup,2,3.5,1\n2,,Tea,two,1,1\n",
        "music/raw/to_process/a.json": make_playlist_body(entry("s1"), entry("s2")),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)

    def run_command(command):
        main(
            [
                arg.format(tmp=tmp_path, tables=awkward_tables)
                for arg in shlex.split(command)
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_queries_are_listed_and_saved(spark, run, tmp_path):
    assert "Total sales of each year." in run("list")
    run("query sales_by_year --tables {tables} --save {tmp}/years")
    assert spark.read.parquet(f"{tmp_path}/years").count() == 5


@pytest.mark.parametrize(
    "view",
    ["logins", "performance", "order_lines", "albums", "songs", "artist_credits"],
)
def test_typed_views_can_be_queried_in_sql(run, view):
    assert "true" in run(f"sql 'SELECT count(*) > 0 FROM {view}' --tables {{tables}}")


def test_sales_and_desk_jobs(run):
    assert "top_product" in run("sales-job --landing {tmp}/sales --output {tmp}/orc")
    merge_output = run(
        "sales-merge --landing {tmp}/sales --history {tmp}/history --start-from {tables}/sales_orders.parquet"
    )
    assert "source_file" in merge_output
    assert "Ada" in run("desk-job --staged {tmp}/desk --output {tmp}/typed")
    assert len(json.loads(run("sales-superseded --history {tmp}/history"))) == 1
    assert "a.csv" in run("sales-restate --landing {tmp}/sales --folder {tmp}/months")
    repair_output = run(
        "desk-repair --output {tmp}/typed --login-dates 'd MMM yy' yyyy-MM-dd"
    )
    assert json.loads(repair_output)["agent_logins"] == {"repaired": 0, "undated": 0}


def test_load_tables_registers_tables_and_ingests_each_file_once(run, tmp_path):
    count_sql = "SELECT 'rows=' || (SELECT count(*) FROM shop.sales_order_orc) || (SELECT max(agent) FROM shop.agentlogin)"
    load_command = f'load-tables --staged {{tmp}}/desk --landing {{tmp}}/sales --output {{tmp}}/out --into shop --sql "{count_sql}"'
    assert "rows=1Ada" in run(load_command)
    (tmp_path / "sales/b.csv").write_text(f"header\n{sales_line(2)}\n")
    assert "rows=2Ada" in run(load_command)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        "rows=2Ada" in run(load_command)
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )


def test_order_jobs(run):
    topic_args = "--topic {tmp}/topic --registry {tables}/schema_registry.parquet"
    publish_output = run(
        "publish-orders --export {tmp}/export --folder {tmp}/flow/publisher "
        + topic_args
    )
    assert json.loads(publish_output) == {"published": 1, "rejected": 1}
    flow_output = run(
        "order-flow --export {tmp}/export --output {tmp}/flow " + topic_args
    )
    assert json.loads(flow_output) == {"published": 0, "rejected": 0, "consumed": 1}
    assert json.loads(
        run("consume-orders table --folder {tmp}/table " + topic_args)
    ) == {"records": 1}
    assert "2024-03-09 10:00:00" in run(
        "consume-orders hourly-revenue --folder {tmp}/hours " + topic_args
    )


def test_playlist_jobs(run):
    assert json.loads(
        run("playlists-daily --base {tmp}/music --run-date 2024-03-09")
    ) == {"archived": 1}
    assert json.loads(run("playlists-on-arrival --base {tmp}/music")) == {"archived": 0}
    load_output = run(
        "playlists-warehouse --base {tmp}/music --warehouse {tmp}/warehouse"
    )
    assert json.loads(load_output) == {"album": 1, "songs": 2, "artist": 1}
    assert "s2" in run(
        "current-songs --files {tmp}/music/raw/processed --folder {tmp}/songs"
    )
    assert "lead-b1" in run("song-mart --base {tmp}/music --into reporting")
