"""Test the physical plan properties that determine how the jobs perform at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support.compare import get_executed_plan
from tripflow.feeds import YELLOW
from tripflow.operators.frames import broadcast_if_small
from tripflow.plans.incremental import FactTable
from tripflow.plans.marts import REVENUE_KEY, dim_zones, monthly_zone_revenue
from tripflow.plans.on_demand import fhv_facts, revenue_of_feeds, taxi_facts
from tripflow.plans.queries import star_schema_build
from tripflow.plans.star_schema import FACTS, publish_facts
from tripflow.quality.queries import dedup_loss_audit, quality_report
from tripflow.reports import demand
from tripflow.reports import queries as reports
from tripflow.session import setting
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse


@pytest.fixture
def tables(spark, data_dir):
    """Yield the smallest dataset with automatic broadcast joins disabled to simulate large tables."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
    ):
        yield data_dir("sf0.001")


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_revenue_shuffles_once_for_deduplication_and_once_for_aggregation(
    spark, tables
):
    plan = get_executed_plan(monthly_zone_revenue(taxi_facts(spark, tables)))
    assert count_shuffles(plan) == 2
    assert plan.count("BroadcastHashJoin") == 2
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)
    assert "md5" not in plan and "Python" not in plan


def test_revenue_partial_aggregation_groups_only_by_revenue_key(spark, tables):
    dataset = Dataset(spark, tables)
    plan = get_executed_plan(
        revenue_of_feeds(dataset.taxi_feeds(), dim_zones(dataset.zone_lookup()))
    )
    (keys,) = re.findall(r"keys=\[(.*?)\], functions=\[partial_sum", plan)
    assert re.findall(r"(\w+)#", keys) == list(REVENUE_KEY)


def test_dedup_loss_audit_uses_two_shuffles_one_sort_and_no_joins(spark, tables):
    plan = get_executed_plan(dedup_loss_audit(spark, tables))
    assert (count_shuffles(plan), plan.count(" Sort "), plan.count("Join")) == (2, 1, 0)


def count_taxi_scans(spark, job):
    """Run a job and count the green and yellow trip scans in its physical plans."""
    list_executions = spark._jsparkSession.sharedState().statusStore().executionsList

    def get_recent_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = list_executions().takeRight(10)
        executions = map(recent.apply, range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_recent_plans()
    job()
    job_plans = "".join(
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    )
    return job_plans.count("green_trips.parquet"), job_plans.count(
        "yellow_trips.parquet"
    )


def test_quality_report_scans_each_raw_feed_once(spark, tables):
    assert count_taxi_scans(spark, lambda: quality_report(spark, tables)) == (1, 1)


def test_initial_merge_scans_each_raw_feed_once(spark, tables, folder):
    dataset = Dataset(spark, tables)
    table = FactTable(folder, dim_zones(dataset.zone_lookup()))
    assert count_taxi_scans(spark, lambda: table.merge(dataset.taxi_feeds())) == (1, 1)


def test_published_fact_count_prunes_partitions_by_year(spark, tables, warehouse):
    publish_facts(warehouse, "fact_trips", taxi_facts(spark, tables))
    count_df = demand.count_trips_in_years(warehouse.read("fact_trips"), [2020])
    assert {
        re.search(r"pickup_month=(\d+)", path)[1] for path in count_df.inputFiles()
    } == {"2020"}
    assert (
        count_df.first() == reports.fact_trips_in_years(spark, tables, [2020]).first()
    )


def test_build_rebalances_filtered_facts_before_adding_keys_and_names(spark, tables):
    original_replace = Warehouse.replace
    with mock.patch.object(
        Warehouse, "replace", autospec=True, side_effect=original_replace
    ) as spy:
        star_schema_build(spark, tables)
    written_dfs = {call.args[1]: call.args[2] for call in spy.call_args_list}
    for table in FACTS:
        pre_shuffle_plan = get_executed_plan(written_dfs[table]).partition("REBALANCE")[
            2
        ]
        pre_shuffle_plan = pre_shuffle_plan.partition("BroadcastQueryStage")[0]
        assert not re.search(r"tripid|_description|_borough|_zone#", pre_shuffle_plan)
        assert pre_shuffle_plan.count("LeftSemi") == 2


def test_fhv_facts_require_no_shuffle(spark, tables):
    assert count_shuffles(get_executed_plan(fhv_facts(spark, tables))) == 0


def test_fact_count_prunes_columns_and_pushes_down_year_filter(spark, tables):
    plan = get_executed_plan(reports.fact_trips_in_years(spark, tables))
    assert "fare_amount" not in plan and "file_month" not in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-01-01T00:00)" in plan


def test_percentiles_scan_trips_once(spark, tables):
    plan = get_executed_plan(reports.monthly_fare_percentiles(spark, tables))
    assert plan.count("yellow_trips.parquet") == 1


def test_csv_parsing_scans_and_splits_lines_once_across_all_headers(spark, tables):
    archive = Dataset(spark, tables).archive()
    plan = get_executed_plan(archive.open(archive.deliveries).values())
    assert (
        plan.count("csv_lines.parquet"),
        plan.count(" split("),
        count_shuffles(plan),
    ) == (1, 1, 0)


def test_lookup_above_size_limit_is_not_broadcast(spark, tables):
    dataset = Dataset(spark, tables)
    lookup_df = broadcast_if_small(dataset.zone_lookup(), limit_bytes=100)
    joined_df = dataset.trips(YELLOW).join(
        lookup_df, F.col("pulocationid") == F.col("locationid")
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
