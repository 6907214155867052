"""Order job tests that go beyond a single SQL comparison: restarts, publishing, cutoffs, baskets and forecasts."""

import itertools
import json
import os
import signal
import threading
import uuid
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, length

from tallyworks.functions.temporal import epoch_seconds
from tallyworks.orders import (
    audits,
    baskets,
    consumers,
    expected_sql,
    forecast,
    live,
    messages,
    queries,
)
from tallyworks.orders.consumers import ConsumerGroup
from tallyworks.orders.cutoff import final_hourly_revenue
from tallyworks.orders.flow import run_order_flow
from tallyworks.orders.publisher import encode, publish
from tallyworks.orders.upgrades import OrderStore, consume_and_replay
from tallyworks.sources.registry import get_latest_schema
from tallyworks.sources.tables import read_table
from tallyworks.sources.topics import FolderTopic
from tallyworks.streaming.replay import split_by_range
from tests.awkward_rows import REGISTRY, frame_bytes, order_value, schema_text
from tests.support import (
    assert_same_rows,
    remove_last_commit,
    create_df,
    run_sql,
    fetch_sql_rows,
)


@pytest.fixture
def group(spark, tmp_path):
    registry = create_df(spark, REGISTRY, "schema_registry")
    return ConsumerGroup(
        spark, FolderTopic(f"{tmp_path}/topic"), registry, f"{tmp_path}/group"
    )


def publish_messages(group, batch_id, *values, sent_at=datetime(2024, 3, 9, 18)):
    records = [
        (100 * batch_id + n, 0, sent_at, None, value) for n, value in enumerate(values)
    ]
    group.topic.append(
        create_df(group.spark, records, "order_topic"), f"delivery-{batch_id}"
    )


def write_export(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(
        "\n".join(["Order ID,When,What,How many,Price,Lines", *lines])
    )


def with_new_schema_version(group, required=(), **field_types):
    schema = json.loads(schema_text()) | {"required": list(required)}
    schema["properties"] |= {
        name: {"type": json_type} for name, json_type in field_types.items()
    }
    versions = [*REGISTRY, (77, messages.SUBJECT, 11, json.dumps(schema))]
    return replace(group, registry=create_df(group.spark, versions, "schema_registry"))


def rejects_with_size(group):
    return consumers.quarantine_rejects(group).output.withColumn(
        "value_bytes", length("msg_value")
    )


RESUMABLE_CONSUMERS = [
    (consumers.consume_to_table, expected_sql.ORDERS_CONSUME),
    (consumers.consume_to_csv, expected_sql.ORDERS_TOPIC_TO_CSV),
    (rejects_with_size, expected_sql.ORDERS_REJECTS),
    (consumers.tally_partitions, expected_sql.ORDERS_SHARED_GROUP),
    (live.drop_redeliveries, expected_sql.STREAM_DROP_REDELIVERIES),
    (live.hourly_revenue, expected_sql.STREAM_HOURLY_REVENUE),
    (live.trending_dishes, expected_sql.STREAM_TRENDING_DISHES),
    (live.dish_totals, expected_sql.STREAM_DISH_TOTALS_UPSERT),
    (live.assemble_orders, expected_sql.STREAM_ORDER_ASSEMBLY),
]


@pytest.mark.parametrize(
    ("job", "sql"),
    RESUMABLE_CONSUMERS,
    ids=[job.__name__ for job, _ in RESUMABLE_CONSUMERS],
)
def test_output_is_unaffected_by_arrival_order_restarts_and_replays(
    spark, awkward_tables, group, job, sql
):
    records_df = read_table(spark, awkward_tables, "order_topic")
    for batch_id, (min_offset, max_offset) in enumerate(
        [(500, 999), (200, 499), (0, 199)]
    ):
        group.topic.append(
            records_df.filter(col("msg_offset").between(min_offset, max_offset)),
            f"delivery-{batch_id}",
        )
        result = job(group)
        if batch_id == 1:
            remove_last_commit(f"{group.folder}/progress")
    columns, expected = run_sql(awkward_tables, sql)
    output_df = result.output if isinstance(result, consumers.Consumed) else result
    assert_same_rows(output_df.select(columns), expected)


def test_each_run_counts_only_new_records(group):
    publish_messages(group, 0, order_value(1), order_value(2), None, b"not a message")
    assert consumers.consume_to_console(group) == 2
    assert consumers.consume_to_console(group) == 0
    publish_messages(group, 1, order_value(3))
    assert consumers.consume_to_console(group) == 1


def test_every_consumed_record_is_printed_once(group, capsys):
    publish_messages(group, 0, *map(order_value, range(350)))
    assert consumers.consume_to_console(group) == 350
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert sorted(record["order_number"] for record in printed) == list(range(350))


def test_schema_evolution_adds_new_fields_to_consumer_table(group):
    publish_messages(group, 0, order_value(1))
    consumers.consume_to_table(group)
    publish_messages(
        group, 1, frame_bytes('{"Order Number":2,"Paid":true,"Msg_Key":"not the key"}')
    )
    df = consumers.consume_to_table(
        with_new_schema_version(group, Paid="boolean", Msg_Key="string")
    ).output
    assert_same_rows(
        df.select("order_number", "paid", "msg_key_"),
        [(1.0, None, None), (2.0, True, "not the key")],
    )


def test_schema_upgrade_recovers_newly_valid_records_from_quarantine(group):
    table_values = [
        "4",
        "2.0",
        "1e2",
        "9007199254740993",
        "1e30",
        "2.5",
        "9007199254740993.5",
        '"4"',
    ]
    new_payloads = [
        frame_bytes(f'{{"Order Number":{n},"Table":{table}}}')
        for n, table in enumerate(table_values, 10)
    ]
    old_payloads = [order_value(1), order_value(2, quantity=0.5), order_value(None)]
    publish_messages(
        group,
        0,
        *old_payloads,
        *new_payloads,
        frame_bytes('{"Table":1}'),
        b"not a message",
        None,
    )
    assert consume_and_replay(group) == Counter(stored=3, recovered=0, quarantined=10)

    upgraded_group = with_new_schema_version(
        group, ["Order Number"], Table="integer", Quantity="integer"
    )
    remove_last_commit(f"{group.folder}/progress")
    assert consume_and_replay(upgraded_group) == Counter(
        stored=8, recovered=5, quarantined=5
    )
    publish_messages(group, 1, order_value(3), order_value(None))
    assert consume_and_replay(upgraded_group) == Counter(
        stored=9, recovered=0, quarantined=6
    )

    store = OrderStore(upgraded_group)
    accepted_rows = [
        (1.0, 10, True, None),
        (2.0, 10, False, None),
        (None, 10, False, None),
        (3.0, 11, True, None),
    ]
    recovered_rows = [
        (float(n), 11, True, table)
        for n, table in enumerate([4, 2, 100, 2**53 + 1, None], 10)
    ]
    conformance_df = store.with_conformance().select(
        "order_number", "schema_version", "conforms", "table"
    )
    assert_same_rows(conformance_df, accepted_rows + recovered_rows)
    reasons = dict(store.quarantined().select("msg_value", "reason").collect())
    assert (reasons[new_payloads[-1]], reasons[order_value(None)]) == (
        "wrong_type",
        "missing_member",
    )


def test_interrupted_consumer_stops_and_reports_record_count(spark, group, request):
    def interrupt_after_first_batch():
        while not finished.wait(0.2):
            if any(query.lastProgress for query in spark.streams.active):
                os.kill(os.getpid(), signal.SIGINT)
                return

    finished = threading.Event()
    request.addfinalizer(finished.set)
    publish_messages(group, 0, order_value(1), order_value(2))
    threading.Thread(target=interrupt_after_first_batch, daemon=True).start()
    polling_group = ConsumerGroup(
        spark, group.topic, group.registry, group.folder, every="1 second"
    )
    assert consumers.consume_to_table(polling_group).records == 2
    assert not spark.streams.active


def test_every_valid_line_is_published_with_unique_key(spark, tables):
    published = queries.orders_publish(spark, tables).collect()
    assert_same_rows(
        [row[3:] for row in published],
        fetch_sql_rows(tables, expected_sql.ORDERS_END_TO_END),
    )
    assert len({uuid.UUID(row.msg_key) for row in published}) == len(published)
    latest_id_sql = "SELECT arg_max(schema_id, schema_version) FROM schema_registry WHERE subject = 'takeaway-value'"
    expected_ids = {
        (partition, *fetch_sql_rows(tables, latest_id_sql)[0])
        for partition in range(3)
        if published
    }
    assert {(row.partition_id, row.schema_id) for row in published} == expected_ids


def test_publisher_uses_latest_registered_schema(spark, group, tmp_path):
    write_export(tmp_path / "export", "1.csv", "1,,Soup,2,3.5,1", "2,,Tea,1,,")
    narrower_schema = (
        77,
        messages.SUBJECT,
        11,
        schema_text(without=["Total products"]),
    )
    registry = create_df(spark, [*REGISTRY, narrower_schema], "schema_registry")
    counts = publish(
        spark, f"{tmp_path}/export", group.topic, registry, f"{tmp_path}/publisher"
    )
    assert counts == {"published": 1, "rejected": 1}
    expected_value = (
        b'\x00\x00\x00\x00\x4d{"Order Number":2,"Item Name":"Tea","Quantity":1}'
    )
    assert_same_rows(group.topic.read(spark).select("msg_value"), [(expected_value,)])
    rejected_df = spark.read.parquet(
        f"{tmp_path}/publisher/rejected", recursiveFileLookup=True
    )
    assert_same_rows(
        rejected_df, [("1", None, "Soup", "2", "3.5", "1", "Total products", None)]
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_publisher_validates_raw_values_and_field_counts(
    spark, group, tmp_path, line_breaks
):
    lines = [
        "A-17,,Soup,2,3.5,1",
        "16118.0,,[Tea],002,-00.50,1",
        "3,,Fish,Chips,1,1,1",
        "4,,Pie,1",
        "5,,Pie,1,1,all",
    ]
    write_export(tmp_path / "export", "1.csv", *lines)
    folder = f"{tmp_path}/publisher"
    counts = publish(
        spark,
        f"{tmp_path}/export",
        group.topic,
        group.registry,
        folder,
        line_breaks=line_breaks,
    )
    assert counts == {"published": 1, "rejected": 4}
    published_df = messages.decode(group.topic.read(spark), group.schema()).select(
        messages.LINE_COLUMNS
    )
    assert_same_rows(published_df, [(16118.0, None, "[Tea]", 2.0, -0.5, 1.0)])
    rejected_rows = spark.read.parquet(
        f"{folder}/rejected", recursiveFileLookup=True
    ).collect()
    errors = {
        row.order_number: (row.malformed_line or row.rejected_member).strip()
        for row in rejected_rows
    }
    assert errors == {
        "A-17": "Order Number",
        "3": lines[2],
        "4": lines[3],
        "5": "Total products",
    }


def test_encode_validates_required_and_integer_fields(spark, group):
    schema = with_new_schema_version(
        group, ["Order Number"], Quantity="integer"
    ).schema()
    rows = [
        (number, None, None, quantity, None, None)
        for number, quantity in [(1, "2.0"), (2, "2.5"), (None, "2")]
    ]
    encoded_df = encode(create_df(spark, rows, "takeaway_orders"), schema).select(
        "order_number", "rejected_member"
    )
    assert_same_rows(encoded_df, [(1, None), (2, "Quantity"), (None, "Order Number")])


def test_numeric_overflow_is_rejected_instead_of_encoded_as_string(spark, group):
    lines_df = create_df(
        spark, [(1, None, "Soup", "9" * 400, "1", 1)], "takeaway_orders"
    )
    encoded_df = encode(lines_df, get_latest_schema(group.registry, messages.SUBJECT))
    assert_same_rows(
        encoded_df.select("rejected_member", "msg_value"), [("Quantity", None)]
    )


def test_two_publishers_can_write_sequentially_to_same_topic(spark, group, tmp_path):
    write_export(tmp_path / "export", "1.csv", "1,,Soup,2,3.5,1")
    for name in ("first", "second"):
        assert (
            publish(
                spark,
                f"{tmp_path}/export",
                group.topic,
                group.registry,
                f"{tmp_path}/{name}",
            )["published"]
            == 1
        )
    assert group.topic.read(spark).select("msg_key").distinct().count() == 2


def test_order_flow_resumes_without_loss_or_duplicates(spark, group, tmp_path):
    def run_flow():
        return run_order_flow(
            spark, f"{tmp_path}/export", group.topic, group.registry, f"{tmp_path}/flow"
        )

    write_export(
        tmp_path / "export",
        "1.csv",
        "1,,Soup,2,3.5,1",
        "1,,Soup,2,3.5,1",
        "2,,Tea,two,1,1",
    )
    assert run_flow()[1] == {"published": 2, "rejected": 1, "consumed": 2}
    remove_last_commit(f"{tmp_path}/flow/publisher/progress")
    remove_last_commit(f"{tmp_path}/flow/consumer/progress")
    write_export(tmp_path / "export", "2.csv", "3,,Tea,1,1,1")
    output_df, counts = run_flow()
    assert counts == {"published": 1, "rejected": 0, "consumed": 1}
    assert_same_rows(output_df.select("order_number"), [(1.0,), (1.0,), (3.0,)])
    assert group.topic.read(spark).select("msg_key").distinct().count() == 3
    lines_per_file = [
        path.read_text().splitlines()
        for path in tmp_path.glob("flow/consumer/output/*/*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {",".join(messages.LINE_COLUMNS)}
    assert sum(len(lines) - 1 for lines in lines_per_file) == 3


def test_reconciliation_distinguishes_order_numbers_beyond_double_precision(
    spark, group
):
    publish_messages(
        group, 0, order_value(2**53 + 1), order_value(7.0), order_value(7.5)
    )
    export_df = create_df(spark, [(2**53,), (2**53 + 1,), (7,)], "order_number bigint")
    audit_df = audits.reconcile(
        export_df,
        group.topic.read(spark),
        get_latest_schema(group.registry, messages.SUBJECT),
    )
    assert_same_rows(
        audit_df,
        [
            (2**53, 1, 0, "unpublished"),
            (2**53 + 1, 1, 1, "complete"),
            (7, 1, 1, "complete"),
        ],
    )


def test_hourly_window_is_emitted_once_after_cutoff(group):
    def order_at(time_of_day, day="09/03/2024"):
        return order_value(date=f"{day} {time_of_day}", quantity=1, price=2.0)

    publish_messages(
        group,
        0,
        order_at("10:15"),
        order_at("12:59"),
        order_at("10:00", day="09/03/2042"),
    )
    assert final_hourly_revenue(group).hours.count() == 0
    publish_messages(group, 1, order_at("10:58"), order_at("10:59"), order_at("13:01"))
    first_window = (datetime(2024, 3, 9, 10), 2, 2.0, 4.0)
    assert_same_rows(final_hourly_revenue(group).hours, [first_window])
    remove_last_commit(f"{group.folder}/progress")
    publish_messages(group, 2, order_at("10:45"), order_at("12:00"), order_at("15:30"))
    result = final_hourly_revenue(group)
    assert_same_rows(
        result.hours, [first_window, (datetime(2024, 3, 9, 12), 2, 2.0, 4.0)]
    )
    assert_same_rows(
        result.set_aside.select("msg_offset", "reason"),
        [(2, "postdated"), (100, "late"), (200, "late")],
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_cutoff_drops_exactly_the_late_records_regardless_of_batching(
    spark, sample_tables, group, batches
):
    group = replace(group, registry=read_table(spark, sample_tables, "schema_registry"))
    records_df = read_table(spark, sample_tables, "order_topic")
    for batch_id, batch_df in enumerate(
        split_by_range(records_df, epoch_seconds(col("msg_time")), batches)
    ):
        group.topic.append(batch_df, f"delivery-{batch_id}")
        result = final_hourly_revenue(group)
    late_rows = fetch_sql_rows(sample_tables, expected_sql.records_past_cutoff_sql())
    assert late_rows
    assert_same_rows(result.set_aside.select("partition_id", "msg_offset"), late_rows)
    assert_same_rows(
        result.hours,
        fetch_sql_rows(sample_tables, expected_sql.STREAM_REVENUE_WITH_CUTOFF),
    )


def test_frequent_itemsets_match_apriori_reference(spark, tables):
    orders = fetch_sql_rows(
        tables,
        """SELECT list(DISTINCT item_name) FROM takeaway_orders
        WHERE order_number IS NOT NULL AND item_name IS NOT NULL GROUP BY order_number""",
    )
    expected, frequent_itemsets = [], {()}
    while frequent_itemsets:
        counts = Counter(
            (*prefix, dish)
            for (dishes,) in orders
            for prefix in frequent_itemsets
            if set(prefix).issubset(dishes)
            for dish in dishes
            if (dish,) > prefix[-1:]
        )
        frequent_itemsets = {
            itemset
            for itemset, count in counts.items()
            if count >= 5 and 200 * count >= len(orders)
        }
        expected += [
            (list(itemset), len(itemset), counts[itemset])
            for itemset in frequent_itemsets
        ]
    assert_same_rows(queries.frequent_dish_sets(spark, tables), expected)


def test_largest_baskets_are_counted_without_exploding_all_pairs(spark):
    menu = [f"dish {n}" for n in range(20_000)]
    lines = [
        *itertools.product(range(4), menu),
        (4, menu[0]),
        (4, menu[1]),
        *enumerate(menu, 5),
    ]
    rules_df = baskets.mine_pair_rules(
        create_df(spark, lines, "order_number bigint, item_name string")
    )
    expected_metrics = (5, 5 / 6, 5 / 6 / (6 / 20_005))
    assert_same_rows(
        rules_df,
        [(menu[0], menu[1], *expected_metrics), (menu[1], menu[0], *expected_metrics)],
    )


def test_baskets_too_large_for_one_task_are_counted_in_chunks(spark):
    menu = [f"dish {n}" for n in range(320)]
    df = create_df(
        spark,
        list(itertools.product(range(6), menu)),
        "order_number bigint, item_name string",
    )
    assert_same_rows(
        baskets.mine_pair_rules(df),
        [(*pair, 6, 1.0, 1.0) for pair in itertools.permutations(menu, 2)],
    )


DEMAND_SQL = r"""
    SELECT item_name, try_strptime(order_date, '%d/%m/%Y %H:%M')::DATE AS day, quantity::DOUBLE AS units
    FROM takeaway_orders WHERE item_name IS NOT NULL AND regexp_full_match(quantity, '-?\d+(\.\d+)?')
        AND regexp_full_match(order_date, '\d\d/\d\d/[12]\d\d\d ([01]\d|2[0-3]):\d\d')"""


def test_forecast_covers_every_known_dish_and_holdout_day(spark, tables):
    forecast_rows = queries.dish_demand_forecast(spark, tables).collect()
    actual_demand = fetch_sql_rows(
        tables,
        f"""WITH lines AS ({DEMAND_SQL}),
        days AS (SELECT max(day) - unnest(range(14))::INTEGER AS day FROM lines),
        dishes AS (SELECT DISTINCT item_name FROM lines WHERE day < (SELECT min(day) FROM days))
        SELECT item_name, day, coalesce(sum(units), 0)
        FROM (SELECT * FROM dishes, days) LEFT JOIN lines USING (item_name, day) GROUP BY ALL""",
    )
    assert_same_rows([row[:-1] for row in forecast_rows], actual_demand)
    assert all(0 <= row.forecast_units < float("inf") for row in forecast_rows)


def test_forecast_halves_squared_error_of_mean_baseline(spark, large_tables):
    forecast_rows = queries.dish_demand_forecast(spark, large_tables).collect()
    holdout_start = f"DATE '{min(row.demand_date for row in forecast_rows)}'"
    daily_means_sql = f"""SELECT item_name, sum(units) / ({holdout_start} - min(min(day)) OVER ())
        FROM ({DEMAND_SQL}) WHERE day < {holdout_start} GROUP BY item_name"""
    means = dict(fetch_sql_rows(large_tables, daily_means_sql))
    squared_error = sum(
        (row.forecast_units - row.actual_units) ** 2 for row in forecast_rows
    )
    assert squared_error <= 0.5 * sum(
        (means[row.item_name] - row.actual_units) ** 2 for row in forecast_rows
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(52)]
    demand = [("Soup", day, 9.0 if day.weekday() == 5 else 2.0) for day in days]
    history_df = create_df(
        spark, demand[:45], "item_name string, demand_date date, units double"
    )
    assert_same_rows(
        forecast.forecast(history_df, days[44], 7).drop("mean_units"), demand[45:]
    )
