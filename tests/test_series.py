"""Compare sliced operators with plain Python reference implementations across split points."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from candlemill.operators.asof import as_of_join
from candlemill.operators.series import (
    SLICE_COLUMN,
    Slicing,
    compute_exact_medians,
    running_maxima,
    running_sums,
    find_runs,
    with_neighbours,
)
from candlemill.operators.smoothing import with_exponential_averages
from tests.building import at, make_df
from tests.comparing import assert_same_rows, get_query_plan

SCHEMA = "key string, n long, value double"
SPLIT_POINTS = {
    "none": (),
    "uneven": (3.0, 4.0, 6.0, 13.0, 50.0, 51.0, 200.0, 999.0),
    "every_row": tuple(map(float, range(300))),
}


@pytest.fixture(params=SPLIT_POINTS)
def slicing(request):
    return Slicing(("key",), "n", SPLIT_POINTS[request.param])


def generate_series(choices) -> dict[str, list[tuple]]:
    rng = random.Random(5)
    lengths = {"long": 250, "thin": 12, "": 2, "single": 1}
    return {
        key: [
            (key, n, rng.choice(choices))
            for n in sorted(rng.sample(range(300), length))
        ]
        for key, length in lengths.items()
    }


def make_series_df(spark, series):
    return make_df(
        spark, [row for rows in series.values() for row in reversed(rows)], SCHEMA
    )


@pytest.mark.parametrize(
    ("operator", "total"), [(running_sums, sum), (running_maxima, max)]
)
def test_running_aggregates_ignore_nulls(spark, slicing, operator, total):
    series = generate_series([None, None, -3.0, 0.5, 2.0, 7.0])
    expected = []
    for rows in series.values():
        for index, row in enumerate(rows):
            values = [value for *_, value in rows[: index + 1] if value is not None]
            expected.append((*row, total(values) if values else None))
    assert_same_rows(
        operator(make_series_df(spark, series), slicing, total="value"), expected
    )


def test_unsliced_running_sums_match_sliced_without_join(spark, slicing):
    df = make_series_df(
        spark, {**generate_series([None, 0.5, 2.0]), None: [(None, 1, 1.0)]}
    )
    unsliced_df = running_sums(
        df, Slicing(("key",), "n", (), long_series=()), total="value"
    )
    assert_same_rows(unsliced_df, running_sums(df, slicing, total="value"))
    assert "Join" not in get_query_plan(unsliced_df)


def test_neighbours_span_slice_boundaries(spark, slicing):
    series, expected = generate_series([*map(float, range(99))]), []
    for rows in series.values():
        padded = [None] * 3 + [value for *_, value in rows] + [None] * 3
        expected += [
            (*row, padded[index : index + 7]) for index, row in enumerate(rows)
        ]
    predicate = F.array_max("nearby") > 85
    result_df = with_neighbours(
        make_series_df(spark, series), slicing, "value", 3, predicate
    )
    assert_same_rows(
        result_df, [row for row in expected if max(filter(None, row[-1])) > 85]
    )


@pytest.mark.parametrize("min_length", [1, 3])
def test_find_runs_merges_runs_across_slices(spark, slicing, min_length):
    series = generate_series([None, 1.0, 1.0, 1.0, 2.0])
    expected = []
    for key, rows in series.items():
        runs = [[*run] for _, run in groupby(rows, key=lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][2], run[0][1], run[-1][1], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
            if len(run) >= min_length
        ]
    runs = find_runs(make_series_df(spark, series), slicing, ["value"], min_length)
    assert_same_rows(runs, expected)


def test_find_runs_counts_duplicate_rows_once(spark, slicing):
    df = make_series_df(spark, generate_series([None, 1.0, 1.0, 1.0, 2.0]))
    duplicated_df = df.union(df.filter("n % 2 = 0")).union(df.filter("n % 3 = 0"))
    assert_same_rows(
        find_runs(duplicated_df, slicing, ["value"], 2),
        find_runs(df, slicing, ["value"], 2),
    )


def test_exponential_averages_propagate_state_across_slices(spark, slicing):
    series = generate_series([1e-6, 1.0, 2.0, 1e6])
    expected = []
    for rows in series.values():
        values = [value for *_, value in rows]
        fast_ema = accumulate(values, lambda ema, value: ema + 0.5 * (value - ema))
        slow_ema = accumulate(values, lambda ema, value: ema + 0.001 * (value - ema))
        expected += [(*row, *emas) for row, *emas in zip(rows, fast_ema, slow_ema)]
    alphas = {"fast": 0.5, "slow": 0.001}
    result_df = with_exponential_averages(
        make_series_df(spark, series), slicing, "value", alphas
    )
    assert_same_rows(result_df, expected)


def test_exact_medians_of_odd_even_and_tied_groups(spark, slicing):
    rng = random.Random(2)
    groups = {
        size: rng.choices(range(rng.choice([5, 300])), k=size) for size in range(1, 40)
    }
    pairs = [(key, n) for key, values in groups.items() for n in values]
    df = make_df(spark, pairs, "key int, n long")
    expected = [(key, float(median(values))) for key, values in groups.items()]
    assert_same_rows(compute_exact_medians(df, slicing), expected)


def test_as_of_join_matches_latest_event_within_tolerance(spark):
    rng = random.Random(4)
    start = at("2025-03-10")
    tolerance = timedelta(minutes=9)

    def generate_keyed_timestamps(count):
        timestamps = [
            start + timedelta(minutes=n) for n in rng.sample(range(200), count)
        ]
        return [
            (key, timestamp) for timestamp in timestamps for key in rng.sample("abc", 2)
        ]

    probes = generate_keyed_timestamps(150) + [("no events", start)]
    events = [(*pair, rng.random()) for pair in generate_keyed_timestamps(25)]
    latest_events = defaultdict(lambda: (None, None))
    for key, probe_time in probes:
        for event in sorted(events):
            if event[0] == key and probe_time - tolerance <= event[1] <= probe_time:
                latest_events[key, probe_time] = event[1:]
    probes_df = make_df(spark, probes, "key string, time timestamp")
    events_df = make_df(spark, events, "key string, time timestamp, value double")
    result_df = as_of_join(
        probes_df, events_df, Slicing.of(probes_df, ["key"], "time"), tolerance
    )
    expected = [(*probe, *latest_events[probe]) for probe in probes]
    assert_same_rows(result_df.select("key", "time", "event.*"), expected)


def test_slicing_splits_only_hot_keys(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        "if(id % 2 = 0, id * id * id, id) AS n",
    )
    slice_counts = (
        Slicing.of(df, ["key"], "n")
        .apply(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for *_, size in slice_counts) < 300
    assert {slice_id for key, slice_id, _ in slice_counts if key != "hot"} == {0}
