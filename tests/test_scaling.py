"""Tests for physical plan properties that determine how jobs scale on a cluster."""

import re
from collections import Counter
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from candlemill.analytics import queries as analytics
from candlemill.analytics.volume import compute_running_vwap
from candlemill.markets import MARKET
from candlemill.operators.bars import build_symbol_time_slicing, current_bars
from candlemill.operators.days import aggregate_daily_bars, preaggregate_days
from candlemill.operators.staging import stage_bars
from candlemill.plans import export, marts
from candlemill.quality import queries as quality
from candlemill.quality.series import find_stale_runs
from candlemill.schemas import MEASURES
from candlemill.sources import layouts
from candlemill.sources.dataset import Dataset
from candlemill.sources.scratch import materialize, get_checkpoint_dir
from tests.building import at, make_bar, day, make_df, setting
from tests.comparing import assert_same_rows, get_query_plan


@pytest.fixture
def data(spark, sample_folder):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield Dataset(spark, sample_folder)


def make_skewed_bars(spark, **skew_exprs):
    """Build bars for 500 symbols, using the given SQL expressions in every third row."""
    defaults = {
        "seq": "id",
        "timestamp": "timestamp_seconds(id)",
        "symbol": "string(id % 500)",
    }
    columns = [
        f"if(id % 3 = 0, {skew_exprs.get(k, v)}, {v}) AS {k}"
        for k, v in defaults.items()
    ]
    measures = [f"1D AS {name}" for name in MEASURES]
    return materialize(spark.range(15_000).selectExpr(*columns, *measures))


def count_executed_plan_nodes(df):
    """Execute the query and count the nodes in its final physical plan by name."""
    df.collect()
    final_plan = get_query_plan(df).split("== Initial Plan ==")[0]
    return Counter(re.findall(r"[+:]- (?:\*\(\d+\) )?(\w+)", final_plan))


def test_daily_bars_are_hash_aggregated_before_sort_or_shuffle(data):
    nodes = re.findall(
        r"[+:]- (\w+)",
        get_query_plan(aggregate_daily_bars(stage_bars(data.history(MARKET)))),
    )
    before_shuffle = nodes[::-1][: nodes[::-1].index("Exchange")]
    assert set(before_shuffle) == {"FileScan", "Project", "HashAggregate"}


def test_preaggregation_handles_microsecond_timestamps(spark):
    step = timedelta(seconds=80, microseconds=7)
    rows = [make_bar(n, at("2025-03-10") + n * step) for n in range(1000)]
    assert preaggregate_days(stage_bars(make_df(spark, rows))).count() == 2


def test_report_prunes_unused_columns(spark, data):
    plan = get_query_plan(analytics.unusual_volume_days(spark, data.folder))
    assert (
        "ReadSchema: struct<seq:bigint,timestamp:timestamp,symbol:string,volume:double>"
        in plan
    )


def test_export_filters_are_pushed_down_to_scan(data):
    plan = get_query_plan(
        export.filter_feed_bars(data.read("hot_bars"), MARKET, [day("2025-03-11")])
    )
    pushed_filters = plan.split("PushedFilters")[1]
    assert "LessThan(timestamp" in pushed_filters and "In(category" in pushed_filters


def test_lookback_filter_prunes_history_partitions_through_view(spark, data, warehouse):
    history = warehouse.table(layouts.history(MARKET)).create()
    history.append(make_df(spark, [make_bar(n, f"2025-03-0{n}") for n in range(1, 8)]))
    plan = get_query_plan(
        marts.filter_lookback_window(
            marts.read_staged_history(history), day("2025-03-07")
        )
    )
    assert "InMemoryFileIndex(2 paths)" in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.running_vwap,
        analytics.ema_macd,
        analytics.most_active_symbols,
        quality.frequent_message_keys,
    ],
)
def test_plan_branches_share_one_scan(spark, data, query):
    result_df = query(spark, data.folder)
    result_df.collect()
    final_plan = get_query_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert "SinglePartition" not in final_plan


def test_running_vwap_without_skew_uses_one_shuffle_and_one_sort(spark):
    node_counts = count_executed_plan_nodes(
        compute_running_vwap(make_skewed_bars(spark))
    )
    assert (
        node_counts["Exchange"],
        node_counts["ReusedExchange"],
        node_counts["Sort"],
    ) == (1, 0, 1)
    assert not [name for name in node_counts if re.search("Join|HashAggregate", name)]


def test_running_vwap_with_skew_reuses_exchange(spark):
    node_counts = count_executed_plan_nodes(
        compute_running_vwap(make_skewed_bars(spark, symbol="'hot'"))
    )
    assert (node_counts["FileScan"], node_counts["ReusedExchange"]) == (1, 1)


def test_hot_key_versions_are_partially_deduplicated_before_shuffle(spark):
    bars = make_skewed_bars(spark, symbol="'hot'", timestamp="timestamp_seconds(7)")
    slicing = build_symbol_time_slicing(bars)
    partitioned_df = slicing.gather(slicing.thin_out(bars, current_bars))
    slice_stats = (
        partitioned_df.groupBy(slicing.slice_keys)
        .count()
        .agg(F.max("count"), F.sum("count"))
    )
    assert tuple(slice_stats.first()) == (20, 10_001)
    assert (
        "partial_max_by"
        in get_query_plan(compute_running_vwap(bars)).rsplit("Exchange", 1)[1]
    )


def test_frequently_redelivered_bars_are_preaggregated_before_shuffle(spark):
    bars = materialize(
        make_skewed_bars(spark).withColumn("seq", F.explode(F.lit([1, 2, 3])))
    )
    assert (
        "partial_max_by"
        in get_query_plan(compute_running_vwap(bars)).rsplit("Exchange", 1)[1]
    )
    assert_same_rows(
        compute_running_vwap(bars), compute_running_vwap(make_skewed_bars(spark))
    )


def test_find_stale_runs_shuffles_bars_once_and_runs_once(spark):
    node_counts = count_executed_plan_nodes(
        find_stale_runs(make_skewed_bars(spark, symbol="'hot'"))
    )
    assert (node_counts["FileScan"], node_counts["Exchange"], node_counts["Sort"]) == (
        1,
        2,
        2,
    )


def test_find_stale_runs_preaggregates_heavily_duplicated_rows(spark):
    bars = make_skewed_bars(
        spark, seq="-1", symbol="'hot'", timestamp="timestamp_seconds(7)"
    )
    result_df = find_stale_runs(bars, min_deliveries=1)
    assert "HashAggregate" in get_query_plan(result_df).rsplit("Exchange", 1)[1]
    assert_same_rows(result_df.groupBy("deliveries").count(), [(1, 10_001)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
