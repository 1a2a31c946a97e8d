"""Tests for model accuracy on held-out data and for the absence of look-ahead leakage."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from roomclime.models import day_shapes, discomfort, next_day, next_hour, unusual_days
from roomclime.operators.rollups import hourly_rollup
from roomclime.queries import inputs, learning
from roomclime.session import session_settings
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_readings,
    collect_sorted_rows,
    run_reference_sql,
)

CUTOFF = learning.DEFAULT_CUTOFF
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture(scope="module")
def hourly_temps(sample_dir) -> dict[tuple, float]:
    rows = collect_sorted_rows(
        run_reference_sql("hourly_rollup", sample_dir), "room", "hour_start", "temp"
    )
    return {(room, hour): temp for room, hour, temp in rows}


def test_next_hour_forecast_beats_persistence_baseline(spark, sample_dir, hourly_temps):
    result = collect_sorted_rows(learning.next_hour_forecast(spark, sample_dir))
    assert [row[:4] for row in result] == [
        (room, hour, temp, hourly_temps[room, hour - HOUR])
        for (room, hour), temp in hourly_temps.items()
        if hour.date() >= CUTOFF and (room, hour - HOUR) in hourly_temps
    ]
    actual, previous, predicted = np.array([row[2:] for row in result]).T
    assert np.abs(predicted - actual).mean() < 0.5 * np.abs(previous - actual).mean()


def test_discomfort_risk_beats_base_rate_baseline(spark, sample_dir):
    comfort_flags = defaultdict(list)
    for room, ts, temp, rh, *_ in collect_sorted_rows(
        run_reference_sql("valid_readings", sample_dir)
    ):
        comfort_flags[room, ts.date()].append(18 <= temp <= 24 and 40 <= rh <= 60)
    examples = [
        (room, day, 2 * sum(flags) < len(flags))
        for (room, day), flags in comfort_flags.items()
        if (room, day - DAY) in comfort_flags
    ]
    result = collect_sorted_rows(learning.discomfort_risk(spark, sample_dir))
    assert [row[:3] for row in result] == [row for row in examples if row[1] >= CUTOFF]
    base_rate = fmean(label for _, day, label in examples if day < CUTOFF)
    labels, risk = np.array([row[2:] for row in result]).T
    assert 0 <= risk.min() <= risk.max() <= 1
    assert ((risk - labels) ** 2).mean() < 0.5 * ((base_rate - labels) ** 2).mean()


def test_predictions_do_not_leak_future_data(spark, awkward_dir, tmp_path):
    def train_and_predict(readings, model_dir):
        hourly = hourly_rollup(readings, ["temp"])
        daily = discomfort.aggregate_daily_comfort(readings)
        next_hour.train(hourly, CUTOFF, f"{model_dir}/hour")
        discomfort.train(daily, CUTOFF, f"{model_dir}/day")
        forecasts = next_hour.forecast(hourly, CUTOFF, f"{model_dir}/hour")
        first_hour = forecasts.where(f"hour_start = timestamp_ntz'{CUTOFF}'")
        first_day = discomfort.score(daily, CUTOFF, f"{model_dir}/day").where(
            col("day") == CUTOFF
        )
        return collect_sorted_rows(
            first_hour, "room", "predicted"
        ), collect_sorted_rows(first_day, "room", "risk")

    readings = inputs.readings(spark, awkward_dir)
    perturbed_temp = when(to_date("ts") >= CUTOFF, 35.0).otherwise(col("temp"))
    original = train_and_predict(readings, tmp_path / "real")
    perturbed = train_and_predict(
        readings.withColumn("temp", perturbed_temp), tmp_path / "altered"
    )
    for original_rows, perturbed_rows in zip(original, perturbed):
        assert original_rows
        assert_same_rows(original_rows, perturbed_rows, tolerance=1e-6)


def test_models_return_neutral_predictions_without_training_data(spark, tmp_path):
    readings = make_readings(
        spark,
        [
            ("New", "2025-02-01 23:00", 20.0, 50.0),
            ("New", "2025-02-02 00:00", 30.0, 50.0),
        ],
    )
    hourly = hourly_rollup(readings)
    daily = discomfort.aggregate_daily_comfort(readings)
    next_hour.train(hourly, CUTOFF, f"{tmp_path}/hour")
    discomfort.train(daily, CUTOFF, f"{tmp_path}/day")
    assert (
        next_hour.forecast(hourly, CUTOFF, f"{tmp_path}/hour").first().predicted == 20.0
    )
    assert discomfort.score(
        daily, CUTOFF, f"{tmp_path}/day"
    ).first().risk == pytest.approx(0.5)


def test_day_profiles_cluster_around_centroids(spark, sample_dir, store, hourly_temps):
    curves = defaultdict(list)
    for (room, hour), temp in hourly_temps.items():
        curves[room, hour.date()].append(temp)
    complete_days = {day: curve for day, curve in curves.items() if len(curve) == 24}
    profiles = np.array(list(complete_days.values()))
    profiles -= profiles.mean(axis=1, keepdims=True)

    result = collect_sorted_rows(
        day_shapes.cluster_days(inputs.hourly(spark, sample_dir), store)
    )
    assert [row[:2] for row in result] == list(complete_days)
    clusters = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    published = [
        centroid
        for _, centroid in collect_sorted_rows(
            store.read("day_shapes"), "cluster", "mean_shape"
        )
    ]
    assert np.allclose(published, centroids, rtol=0, atol=1e-9)
    assert np.allclose(
        distances,
        centroid_distances[np.arange(len(profiles)), clusters],
        rtol=0,
        atol=1e-9,
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert (distances**2).sum() < 0.3 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            learning.day_shape_clusters(spark, sample_dir), result, tolerance=1e-9
        )


def test_next_day_forecast_beats_naive_baselines_on_holdout(spark, data_root):
    hourly = inputs.hourly(spark, str(data_root / "sf0.1"))
    day = to_date("hour_start")
    flagged_df = hourly.withColumn(
        "held_out", day == F.max(day).over(Window.partitionBy("room"))
    )
    train_df = flagged_df.where("not held_out").drop("held_out")
    forecasts = next_day.next_day_forecast(train_df).toPandas()
    assert set(forecasts.groupby("room").size()) == {24}

    join_keys = ["room", "hour_start"]
    train_pdf = train_df.toPandas()
    typical = train_pdf.groupby(["room", train_pdf.hour_start.dt.hour.rename("hour")])[
        ["temp", "rh"]
    ].mean()
    eval_pdf = (
        forecasts.assign(hour=forecasts.hour_start.dt.hour)
        .merge(hourly.toPandas(), on=join_keys, suffixes=("", "_actual"))
        .merge(typical, on=["room", "hour"], suffixes=("", "_typical"))
    )
    lagged_pdf = train_pdf.assign(hour_start=train_pdf.hour_start + DAY)
    eval_with_lag_pdf = eval_pdf.merge(
        lagged_pdf, on=join_keys, suffixes=("", "_before")
    )
    assert len(eval_with_lag_pdf) > 500

    def compute_mae(pdf, measure: str, suffix: str = "") -> float:
        return (pdf[measure + suffix] - pdf[f"{measure}_actual"]).abs().mean()

    for measure in ("temp", "rh"):
        for pdf, suffix, max_ratio in (
            (eval_pdf, "_typical", 0.7),
            (eval_with_lag_pdf, "_before", 0.9),
        ):
            assert compute_mae(pdf, measure) < max_ratio * compute_mae(
                pdf, measure, suffix
            )
        actual = eval_pdf[f"{measure}_actual"]
        in_interval = actual.between(
            eval_pdf[f"{measure}_low"], eval_pdf[f"{measure}_high"]
        )
        assert in_interval.mean() == pytest.approx(0.9, abs=0.07)


def test_forecast_has_typical_day_and_valid_humidity_for_every_room(spark, awkward_dir):
    result = learning.next_day_forecast(spark, awkward_dir).withColumn(
        "hour", F.hour("hour_start")
    )
    forecasts = result.toArrow()
    typical = run_reference_sql("typical_day", awkward_dir)
    assert_same_rows(
        collect_sorted_rows(forecasts, "room", "hour", "typical_temp", "typical_rh"),
        collect_sorted_rows(typical, "room", "hour", "temp", "rh"),
    )
    for low, predicted, high in collect_sorted_rows(
        forecasts, "rh_low", "rh", "rh_high"
    ):
        assert 0 <= low <= predicted <= high <= 100


@pytest.mark.parametrize(
    "query", [learning.next_day_forecast, learning.unusual_day_scores]
)
def test_results_are_independent_of_shuffle_partitioning(spark, sample_dir, query):
    expected = collect_sorted_rows(query(spark, sample_dir))
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_same_rows(query(spark, sample_dir), expected)


def test_injected_anomalies_score_higher_than_seasonal_drift(spark):
    def generate_reading(ts):
        daily_cycle = math.sin(ts.hour * math.pi / 12)
        seasonal_drift = (ts - start).days / 30
        temp = 15 + seasonal_drift + 3 * daily_cycle + rng.gauss(0, 0.2)
        temp += 8 * (ts.date() == temp_spike_day and ts.hour in (3, 4))
        rh = 50 - 8 * daily_cycle + rng.gauss(0, 1) + 15 * (ts.date() == rh_shift_day)
        return "Sala", ts, temp, rh, None if ts.month == 2 else 9 + rng.gauss(0, 0.2)

    rng = random.Random(0)
    start = parse_ts("2025-01-01")
    temp_spike_day = date(2025, 2, 10)
    rh_shift_day = date(2025, 3, 20)
    rows = [generate_reading(start + step * HOUR) for step in range(24 * 150)] + [
        ("New", start, 20.0, 50.0)
    ]
    scores = unusual_days.unusual_day_scores(hourly_rollup(make_readings(spark, rows)))
    ranked = collect_sorted_rows(
        scores.where("room = 'Sala'"), "place", "score", "day", "measure", "aspect"
    )
    assert len(ranked) == 150
    assert {row[2:] for row in ranked[:2]} == {
        (temp_spike_day, "temp", "shape"),
        (rh_shift_day, "rh", "level"),
    }
    assert ranked[1][1] > 4 * ranked[2][1]
    assert collect_sorted_rows(scores.where("room = 'New'"), "score") == [(0.0,)]
