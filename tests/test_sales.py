"""Sales job tests that SQL comparisons cannot cover: restarts, side outputs, approximate counts and the classifier."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.sales import (
    corrections,
    deal_size,
    expected_sql,
    queries,
    reach,
    reports,
    restatements,
)
from tallyworks.sales.corrections import (
    ORDERS_PER_RUN,
    SalesHistory,
    to_change_records,
    validate_for_merge,
    validate_and_quarantine,
)
from tallyworks.sales.loading import write_landing_files, load_new_files
from tallyworks.sales.restatements import MonthlySales
from tallyworks.sources.tables import read_table
from tests.awkward_rows import sales_line
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    remove_last_commit,
    create_df,
    fetch_sql_rows,
)


def delivery(spark, name, *lines):
    return create_df(
        spark,
        [(name, n, line) for n, line in enumerate(["header", *lines], 1)],
        "sales_csv_lines",
    )


def test_each_landing_file_is_loaded_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    assert load_new_files(spark, str(landing_dir), output_dir).count() == 0
    (landing_dir / "a.csv").write_text(f"header\n{sales_line(1)}\n\n")
    assert load_new_files(spark, str(landing_dir), output_dir).count() == 2
    remove_last_commit(f"{output_dir}/progress")
    (landing_dir / "b.csv").write_text(f"header\r\n{sales_line(2)}\r\n")
    loaded_df = load_new_files(spark, str(landing_dir), output_dir)
    assert_same_rows(
        loaded_df.select("ordernumber", "dealsize"),
        [(1, "Small"), (None, None), (2, "Small")],
    )
    assert all(name.endswith(".orc") for name in loaded_df.inputFiles())


def test_large_input_is_split_into_multiple_landing_files_without_data_loss(
    spark, tmp_path
):
    write_landing_files(
        delivery(spark, "long.csv", *map(sales_line, range(10))),
        f"{tmp_path}/landing",
        lines_per_file=3,
    )
    assert len(list(tmp_path.glob("landing/**/*.txt"))) == 4
    loaded_df = load_new_files(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
    assert_same_rows(loaded_df.select("ordernumber"), [(n,) for n in range(10)])


def test_validation_writes_typed_rows_and_quarantines_invalid_lines(spark, tmp_path):
    bad_line = sales_line(2, quantity="two", sales="x")
    validate_and_quarantine(
        delivery(spark, "a.csv", sales_line(1, city='"Arden, Upper"'), bad_line),
        f"{tmp_path}/out",
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/out/outcome=accepted")
    assert_same_rows(
        accepted_df.select("ordernumber", "city", "state"), [(1, "Arden, Upper", None)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert_same_rows(
        quarantined_df.select("line_text", "verdict", "bad_column"),
        [(bad_line, "bad_number", "quantityordered")],
    )


def stored(order, amount):
    return (order, None, None, 1, amount, *[None] * 16)


def test_latest_correction_is_not_overwritten_by_replays_or_older_files(
    spark, tmp_path
):
    history = SalesHistory(spark, f"{tmp_path}/history")
    initial_df = create_df(
        spark,
        [stored(1, 1.0)] * 2 + [stored(2, 2.0)] * 2 + [stored(None, 3.0)],
        "sales_orders",
    )
    updates_df = delivery(
        spark,
        "2024-02.csv",
        sales_line(1, sales="7"),
        sales_line(1, sales="6"),
        sales_line(""),
        '"',
    )
    for _ in range(2):
        history.start_from(initial_df)
        history.merge(updates_df)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "2024-01.csv").write_text(
        f"header\n{sales_line(1, sales='9')}\n{sales_line(3, sales='4')}"
    )
    history.merge_new_files(f"{tmp_path}/landing")

    assert_same_rows(
        history.read().select("ordernumber", "sales", "source_file"),
        [
            (1, 6.0, "2024-02.csv"),
            (2, 2.0, None),
            (2, 2.0, None),
            (None, 3.0, None),
            (3, 4.0, "2024-01.csv"),
        ],
    )
    rejected_df = history.read_set_aside()
    assert_same_rows(
        rejected_df.select("line_text", "verdict"),
        [(sales_line(""), "keyless"), ('"', "bad_quotes")],
    )


def test_correction_rewrites_only_affected_partition_and_supersedes_old_versions(
    spark, tmp_path
):
    orders = [n * ORDERS_PER_RUN + offset for n in range(5) for offset in (0, 1)] + [
        None
    ]
    SalesHistory(spark, str(tmp_path)).start_from(
        create_df(spark, [stored(n, 1.0) for n in orders], "sales_orders")
    )
    history = SalesHistory(spark, str(tmp_path))
    for amount in range(2, 6):
        mtimes_before = get_data_file_mtimes(tmp_path / "orders")
        history.merge(
            delivery(spark, f"{amount}.csv", sales_line(orders[4], sales=str(amount)))
        )
        assert {
            path.parent.name
            for path, _ in get_data_file_mtimes(tmp_path / "orders") - mtimes_before
        } == {"part=2"}
    expected = [(n, 5.0 if n == orders[4] else 1.0) for n in orders]
    assert_same_rows(history.read().select("ordernumber", "sales"), expected)
    superseded = [path.split("/")[-2:] for path in history.superseded()]
    assert superseded == [["000000000000", "part=2"], ["000000000003", "part=2"]]


def test_restatements_are_unaffected_by_batching_failures_and_replays(
    spark, sample_tables, tmp_path, monkeypatch
):
    def simulate_failure(*_args):
        raise OSError("stopped")

    lines_df = read_table(spark, sample_tables, "sales_csv_lines")
    file_names = sorted(
        name for (name,) in lines_df.select("file_name").distinct().collect()
    )
    monthly = MonthlySales(spark, str(tmp_path))
    monthly.start_from(read_table(spark, sample_tables, "sales_orders"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SalesHistory, "apply_changes", simulate_failure)
        monthly.apply(
            lines_df.filter(col("file_name") < file_names[len(file_names) // 2])
        )
    MonthlySales(spark, str(tmp_path)).apply(lines_df)
    mtimes_before = get_data_file_mtimes(tmp_path)
    MonthlySales(spark, str(tmp_path)).apply(lines_df)
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    assert_same_rows(
        monthly.log(),
        fetch_sql_rows(sample_tables, expected_sql.SALES_MONTHLY_RESTATEMENTS),
    )
    totals_sql = f"""SELECT year_id, month_id, count(*), coalesce(sum(sales::DOUBLE), 0)
        FROM ({expected_sql.SALES_CORRECTIONS_MERGE}) GROUP BY ALL"""
    assert_same_rows(monthly.totals(), fetch_sql_rows(sample_tables, totals_sql))


def test_older_file_restates_only_lines_without_newer_correction(spark, tmp_path):
    monthly = MonthlySales(spark, str(tmp_path))
    monthly.apply(delivery(spark, "b.csv", sales_line(1, sales="5")))
    monthly.apply(
        delivery(spark, "a.csv", sales_line(1, sales="9"), sales_line(2, sales="1"))
    )
    assert_same_rows(
        monthly.log(),
        [("b.csv", 2020, 2, 1, 0, 1, 5.0), ("a.csv", 2020, 2, 1, 0, 2, 6.0)],
    )


def test_applying_corrections_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    def spy_on_row_count(target, name):
        def wrapper(df, *args):
            max_row_counts[name] = max(max_row_counts.get(name, 0), df.count())
            return original_func(df, *args)

        original_func = getattr(target, name)
        monkeypatch.setattr(target, name, wrapper)

    orders = [stored(n, 1.0) for n in range(5000)] + [
        stored(1, None),
        stored(3, 1.0),
        stored(None, 2.0),
    ]
    monthly = MonthlySales(spark, str(tmp_path))
    monthly.start_from(create_df(spark, orders, "sales_orders"))
    first_df = delivery(
        spark,
        "a.csv",
        sales_line(1, sales="9"),
        sales_line(1, sales="4"),
        sales_line(""),
        "",
    )
    second_df = delivery(
        spark, "b.csv", sales_line(1, sales="3"), sales_line(2, sales="5")
    )
    max_row_counts = {}
    spy_on_row_count(type(first_df), "hint")
    spy_on_row_count(restatements, "_tallies")
    spy_on_row_count(corrections, "last_per_key")
    monthly.apply(first_df.union(second_df))
    assert max_row_counts == {"hint": 2, "_tallies": 3, "last_per_key": 2}

    undated = [
        ("a.csv", None, None, 0, 2, 5001, 5002.0),
        ("b.csv", None, None, 0, 1, 5000, 5001.0),
    ]
    assert_same_rows(
        monthly.log(),
        [*undated, ("a.csv", 2020, 2, 1, 0, 1, 4.0), ("b.csv", 2020, 2, 2, 1, 2, 8.0)],
    )
    unchanged_rows = [
        (order[0], order[4]) for order in orders if order[0] not in (1, 2)
    ]
    history_df = SalesHistory(spark, f"{tmp_path}/history").read()
    assert_same_rows(
        history_df.select("ordernumber", "sales"), [*unchanged_rows, (1, 3.0), (2, 5.0)]
    )


def test_partition_is_compacted_at_file_count_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyworks.sources.parted_table._FILES_BEFORE_PACKING", 3)
    history = SalesHistory(spark, str(tmp_path))
    history.start_from(
        create_df(spark, [stored(n, 1.0) for n in range(5)], "sales_orders")
    )
    file_counts = []
    for order in range(3):
        history.apply_changes(
            to_change_records(
                validate_for_merge(
                    delivery(spark, f"{order}.csv", sales_line(order, sales="2"))
                )
            )
        )
        file_counts.append(len(history.read().inputFiles()))
    assert file_counts == [2, 3, 1]
    assert_same_rows(
        history.read().select("ordernumber", "sales"),
        [(n, 2.0 if n < 3 else 1.0) for n in range(5)],
    )


def test_ties_keep_all_months_but_only_lowest_product_code(spark):
    rows = [
        (2020, 1, "b", 5),
        (2020, 2, "a", 5),
        (2020, 3, "c", 4),
        (2021, 1, "d", None),
    ]
    orders_df = create_df(
        spark,
        rows,
        "year_id int, month_id int, productcode string, quantityordered int",
    )
    assert_same_rows(
        reports.best_months(orders_df), [(2020, 1, 5), (2020, 2, 5), (2021, 1, None)]
    )
    assert_same_rows(reports.top_product_by_quantity(orders_df), [("a", 5)])


def test_approx_distinct_counts_are_close_to_exact_counts(spark, tables):
    exact_counts = fetch_sql_rows(
        tables,
        """SELECT country, year_id, count(DISTINCT ordernumber), count(DISTINCT phone) FROM sales_orders
        WHERE country IS NOT NULL AND year_id IS NOT NULL GROUP BY GROUPING SETS ((country, year_id), (country))""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_orders_by_country(spark, tables).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.04) for row in exact_counts
    }


def test_merged_sketches_do_not_double_count_buyers(spark, tmp_path):
    orders_df = spark.range(400_000).selectExpr(
        "'Norr' AS country",
        "int(id / 200000) AS year_id",
        "id AS ordernumber",
        "string(id % 200000) AS phone",
    )
    sketches_df = reach.write_sketches(orders_df, f"{tmp_path}/summaries")
    overall = (
        reach.estimate_distinct_counts(sketches_df).filter("year_id IS NULL").first()
    )
    assert (overall.approx_orders, overall.approx_buyers) == pytest.approx(
        (400_000, 200_000), rel=0.04
    )


def test_deal_size_is_predicted_for_every_line_in_latest_year(spark, tables):
    scored_rows = queries.deal_size_classifier(spark, tables).collect()
    latest_year_rows = fetch_sql_rows(
        tables,
        """SELECT ordernumber, orderlinenumber, quantityordered, msrp, productline, territory, dealsize
        FROM sales_orders QUALIFY year_id = max(year_id) OVER ()""",
    )
    assert_same_rows([row[:-1] for row in scored_rows], latest_year_rows)
    assert {row.predicted_size for row in scored_rows} <= set(deal_size.SIZES)


def test_saved_model_beats_majority_baseline_without_label_leakage(
    spark, sample_tables, tmp_path
):
    orders_df = read_table(spark, sample_tables, "sales_orders")
    scored_df, _ = deal_size.score_latest_year(orders_df, f"{tmp_path}/model")
    baseline_sql = "SELECT mode(dealsize) FROM sales_orders WHERE year_id < (SELECT max(year_id) FROM sales_orders)"
    ((majority_class,),) = fetch_sql_rows(sample_tables, baseline_sql)
    labelled_rows = [
        row for row in scored_df.collect() if row.dealsize in deal_size.SIZES
    ]
    extra_correct = sum(
        (row.predicted_size == row.dealsize) - (majority_class == row.dealsize)
        for row in labelled_rows
    )
    assert extra_correct >= 0.2 * len(labelled_rows) > 0

    is_latest_year = col("year_id") == orders_df.agg(F.max("year_id")).first()[0]
    relabelled_df = orders_df.withColumn(
        "dealsize", when(is_latest_year, "Large").otherwise(col("dealsize"))
    )
    deal_size.score_latest_year(relabelled_df, f"{tmp_path}/blind")
    assert_same_rows(
        deal_size.predict(
            PipelineModel.load(f"{tmp_path}/blind"), scored_df.drop("predicted_size")
        ),
        scored_df,
    )


@pytest.mark.parametrize(
    ("earlier", "expected"), [(None, "Medium"), ("Small", "Small"), ("Large", "Large")]
)
def test_deal_size_model_handles_single_training_example(
    spark, tmp_path, earlier, expected
):
    rows = [
        (*[None] * 8, year, *[None] * 11, size)
        for year, size in [(2020, earlier), (2021, None)]
    ]
    scored_df, _ = deal_size.score_latest_year(
        create_df(spark, rows, "sales_orders"), f"{tmp_path}/model"
    )
    assert scored_df.first().predicted_size == expected
