"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyworks.cli import discover_queries
from tallyworks.session import session_settings
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, sample_tables):
    def get_plan(name):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, conf):
            return get_executed_plan(discover_queries()[name](spark, sample_tables))

    return get_plan


def extract_read_schemas(plan):
    return " ".join(re.findall("ReadSchema: (.*)", plan))


def test_totals_use_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("sales_by_year")
    assert (
        extract_read_schemas(plan) == "struct<sales:float,year_id:int>"
        and "partial_sum" in plan
    )


def test_unused_casts_are_pruned_and_filters_are_pushed_down(plan_of):
    plan = plan_of("extreme_rating_rows")
    assert extract_read_schemas(plan) == "struct<agent:string,rating:float>"
    assert "PushedFilters: [Or(LessThan(rating,3.5),GreaterThan(rating,4.5))]" in plan


def test_top_n_queries_avoid_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_product_by_quantity")
    assert re.search("WindowGroupLimit.*Partial", plan_of("best_month_per_year"))


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("entry_albums", "artists"),
        ("song_entries_typed", "release_date"),
        ("artists_first_seen", "album"),
        ("artist_dashboard", "external_urls"),
        ("catalog_integrity", "external_urls"),
        ("approx_heavy_songs", "name"),
    ],
)
def test_unused_nested_playlist_fields_are_pruned(plan_of, name, unneeded):
    schema = extract_read_schemas(plan_of(name))
    assert "tracks" in schema and unneeded not in schema


@pytest.mark.parametrize(
    "name", ["orders_decode_lenient", "orders_reconcile", "orders_schema_compatibility"]
)
def test_optimizer_does_not_duplicate_json_parsing(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1 and plan.count("from_json") <= 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("entry_artist_credits", 0),
        ("playlist_file_audit", 0),
        ("albums_first_seen", 1),
        ("country_sales_extremes", 1),
        ("agent_daily_productivity", 1),
        ("desk_hourly_staffing", 3),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall("- Exchange ", plan)) == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
