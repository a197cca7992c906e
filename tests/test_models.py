"""Validate models against NumPy, held-out data and synthetic data with known ground truth."""

import random
from datetime import timedelta

import numpy as np
import pytest
from candlemill.functions.times import date_range, is_on_or_after
from candlemill.markets import CRYPTO
from candlemill.models import (
    anomalies,
    behaviour,
    factors,
    forecasts,
    garch,
    queries,
    sql,
)
from candlemill.sources.dataset import Dataset
from tests.building import NAN, at, make_bar, day, make_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

START = at("2025-01-06 15:00")


def to_pandas(df):
    return df.toArrow().to_pandas()


def history(spark, closes_by_symbol, step=timedelta(days=1)):
    rows = [
        make_bar(
            n,
            START + n * step,
            symbol,
            10.0,
            high=20 + close,
            close=close,
            volume=close,
        )
        for symbol, closes in closes_by_symbol.items()
        for n, close in enumerate(closes)
    ]
    return make_df(spark, rows)


def generate_closes(seed, days=30):
    rng = random.Random(seed)
    return [rng.uniform(9, 11) for _ in range(days)]


FORECASTS = [
    forecasts.forecast_volatility,
    forecasts.forecast_volume,
    forecasts.forecast_movers,
]


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_has_no_target_leakage(spark, tmp_path, forecast):
    def predict(last_close):
        closes = {f"S{n}": [*generate_closes(n), last_close + n] for n in range(14)}
        forecast_df = forecast(
            history(spark, closes), day("2025-02-01"), str(tmp_path / str(last_close))
        )
        return forecast_df.drop(forecast_df.columns[2])

    assert_same_rows(predict(1.0), predict(500.0), rel_tol=1e-6)


@pytest.mark.parametrize("first_test_date", ["2025-01-06", "2025-01-07", "2025-01-13"])
@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_handles_minimal_training_data(
    spark, tmp_path, forecast, first_test_date
):
    bars_df = history(spark, {"S": generate_closes(1)})
    actual = collect_sorted_rows(
        forecast(bars_df, day(first_test_date), str(tmp_path / "model"))
    )
    untrained = (
        forecast is forecasts.forecast_volatility and first_test_date < "2025-01-12"
    )
    assert actual and all(
        row[3] is None if untrained else np.isfinite(row[3]) for row in actual
    )


def test_behaviour_clusters_have_low_inertia(spark, folder):
    clusters_df = queries.symbol_behaviour_clusters(spark, folder)
    assert_matches_sql(clusters_df.drop("cluster_id"), sql.BEHAVIOUR_FEATURES, folder)
    actual = to_pandas(clusters_df)
    features = actual[[*behaviour.FEATURES]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(actual.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert [*centroids.index] == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    assert (
        squared_distances[range(len(actual)), actual.cluster_id].sum()
        <= 0.5 * points.size
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    bars_df = history(spark, {f"S{n}": generate_closes(n % kinds) for n in range(6)})
    assert set(to_pandas(behaviour.cluster_by_behaviour(bars_df)).cluster_id) == set(
        range(kinds)
    )


def test_clustering_raises_when_quality_threshold_is_not_met(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "MAX_RESIDUE", 0)
    bars_df = history(spark, {f"S{n}": generate_closes(n) for n in range(8)})
    with pytest.raises(RuntimeError, match="no good 5 groups"):
        behaviour.cluster_by_behaviour(bars_df, attempts=1)


def test_factors_match_leading_singular_vectors(spark, folder):
    scores = run_sql(sql.STANDARDIZED_RETURNS, folder).to_pandas()
    matrix = scores.pivot(index="trade_date", columns="symbol", values="score").fillna(
        0
    )
    _, singular_values, components = np.linalg.svd(matrix)
    expected = [
        (
            symbol,
            n + 1,
            loading * np.sign(components[n].sum()),
            singular_values[n] ** 2 / (singular_values**2).sum(),
        )
        for n in range(3)
        for symbol, loading in zip(matrix.columns, components[n])
    ]
    assert_same_rows(queries.return_factors(spark, folder), expected, abs_tol=1e-9)


@pytest.mark.parametrize("symbols", [2, 5])
def test_factors_are_orthonormal_for_identical_series(spark, symbols):
    bars_df = history(spark, {f"S{n}": generate_closes(1) for n in range(symbols)})
    actual = to_pandas(factors.compute_factor_loadings(bars_df))
    loadings = actual.pivot(
        index="symbol", columns="factor", values="loading"
    ).to_numpy()
    identity = np.eye(min(symbols, 3))
    assert loadings.T @ loadings == pytest.approx(identity)
    assert [*actual.groupby("factor").explained_share.max()] == pytest.approx(
        identity[0]
    )


def simulate_garch(alpha, beta, steps):
    rng = np.random.default_rng(1)
    variance = 1e-4
    returns = []
    for shock in rng.standard_normal(steps):
        returns.append(shock * variance**0.5)
        variance = (
            1e-4 * (1 - alpha - beta) + alpha * returns[-1] ** 2 + beta * variance
        )
    return np.array(returns), variance


@pytest.mark.parametrize(("alpha", "beta"), [(0.1, 0.85), (0.25, 0.5), (0.04, 0.95)])
def test_garch_recovers_parameters_and_next_variance(alpha, beta):
    returns, next_variance = simulate_garch(alpha, beta, 20_000)
    model = garch.fit_garch(returns)
    assert (model.alpha, model.beta) == pytest.approx((alpha, beta), abs=0.03)
    assert model.next_variance == pytest.approx(next_variance, rel=0.1)


def test_volatility_forecast_rises_after_recent_shocks_but_not_old_outlier(spark):
    returns, _ = simulate_garch(0.1, 0.85, 1000)
    closes = 100 * np.exp(returns.cumsum())
    closes_by_symbol = {
        "usual": closes,
        "turmoil": closes * np.r_[np.ones(990), [1.04, 1.0] * 5],
        "bad tick": closes * np.r_[np.ones(300), 10, np.ones(699)],
        "crash": closes * np.r_[np.ones(997), [0.7] * 3],
        "dip": closes * np.r_[np.ones(997), [0.85] * 3],
        "flat": [5.0] * 100,
        "brief": [5.0, 5.1],
        "single": [5.0],
    }
    forecast_df = garch.forecast_risk(
        history(spark, closes_by_symbol, timedelta(hours=1))
    )
    actual = to_pandas(forecast_df).set_index("symbol")
    volatility = actual.next_day_volatility
    assert volatility["turmoil"] > 1.5 * volatility["usual"]
    assert volatility["bad tick"] == pytest.approx(volatility["usual"], rel=0.35)
    assert (volatility["flat"], actual.alpha["brief"]) == (0, 0)
    assert volatility["crash"] > 1.7 * volatility["dip"] > 2.5 * volatility["usual"]
    assert (actual.status["single"], actual.returns["single"]) == ("no_returns", 0)
    assert np.isnan(volatility["single"])
    assert actual.last_date["usual"] == day("2025-02-17")


def test_forecast_variance_matches_held_out_variance_on_average(spark, sample_folder):
    bars_df = Dataset(spark, sample_folder).history(CRYPTO)
    realized = run_sql(sql.WHOLE_DAY_VARIANCES, sample_folder).to_pandas()
    ratios = []
    for test_date in date_range(day("2025-03-01"), day("2025-03-07")):
        forecast = to_pandas(
            garch.forecast_risk(bars_df.where(~is_on_or_after("timestamp", test_date)))
        )
        joined = forecast.merge(realized[realized.trade_date == test_date])
        ratios.extend(joined.variance / joined.next_day_volatility**2)
    assert len(ratios) > 50
    assert 1 / 1.5 < np.mean(ratios) < 1.5


def test_garch_covers_all_crypto_symbols_and_fits_stationary_models(spark, folder):
    actual = to_pandas(queries.per_symbol_garch_forecast(spark, folder))
    expected_symbols = run_sql("SELECT DISTINCT symbol FROM crypto_history", folder)
    assert_same_rows(zip(actual.symbol), expected_symbols)
    actual = actual[actual.status == "fitted"]
    assert len(actual) > 10
    assert (actual.alpha + actual.beta).between(0, 1, inclusive="left").all()
    assert actual.value_at_risk.between(0, 1).all()


def test_detects_injected_anomalies_in_held_out_bars(spark, warehouse):
    rng = random.Random(2)

    def simulate_bar(n, symbol="AAA", range_level=None, size_level=None):
        activity = rng.gauss(0, 0.5)
        price_range = 0.3 * np.exp(activity if range_level is None else range_level)
        volume = np.exp(
            10 + (activity if size_level is None else size_level) + rng.gauss(0, 0.1)
        )
        prices = {
            "high": 100 + price_range,
            "close": 100 + price_range * rng.uniform(0.3, 1),
        }
        return make_bar(
            n, START + timedelta(minutes=n), symbol, 100.0, **prices, volume=volume
        )

    profiles = warehouse.table(anomalies.TRADING_PROFILES)
    anomalies.fit_profiles(make_df(spark, map(simulate_bar, range(2000))), profiles)
    anomalous_bars = [
        simulate_bar(0, range_level=0.8, size_level=-0.8),
        simulate_bar(1, size_level=6.0),
        make_bar(2, START + timedelta(minutes=2), close=NAN),
    ]
    normal_bars = [*map(simulate_bar, range(3, 1000)), simulate_bar(0, "NEW")]
    scores_df = anomalies.score_bars(
        make_df(spark, anomalous_bars + normal_bars), profiles.read()
    )
    actual = to_pandas(scores_df).sort_values(
        ["symbol", "timestamp"], ignore_index=True
    )
    assert actual.is_anomalous[:3].all() and actual.is_anomalous[3:].mean() < 0.005
    assert actual.loc[0, ["move_z", "range_z", "size_z"]].abs().max() < 3
    assert [*actual.cause[1:3]] == ["size", "unusable"]
    assert actual.score[3:].notna().all()


def test_every_hot_bar_is_scored_or_flagged_unusable(spark, folder):
    scores_df = queries.anomalous_bar_scores(spark, folder)
    bar_keys_sql = "SELECT DISTINCT symbol, timestamp FROM hot_bars"
    assert_matches_sql(scores_df.select("symbol", "timestamp"), bar_keys_sql, folder)
    actual = to_pandas(scores_df)
    assert (np.isfinite(actual.score) != (actual.cause == "unusable")).all()
