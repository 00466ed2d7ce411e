"""Test the models against brute-force references, synthetic data with known ground truth, and holdout days."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from statistics import fmean, mean, pvariance

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    greatest,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from hygrolake.models import baselines, clusters, drift, forecast, peers
from hygrolake.plans import marts, staging
from hygrolake.queries import snapshot, load_sql_definition
from tests.comparison import SNAPSHOTS, assert_same_rows
from tests.rows import DAY, HOUR, NOON, create_df, reading

parametrize_snapshots = pytest.mark.parametrize("tables", SNAPSHOTS)

LOCAL_MIDNIGHT = datetime(2024, 6, 1, 4)
HOLDOUT_DATE_RANGE = (date(2024, 7, 1), date(2024, 7, 10))


def reference_clipped_stats(values):
    retained, iterations = [Fraction(value) for value in values], 0
    while iterations < 10:
        avg, variance = mean(retained), pvariance(retained)
        inliers = [value for value in retained if (value - avg) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    bounds = (
        Decimal(int(100 * bound)).scaleb(-2) for bound in (min(retained), max(retained))
    )
    return (
        len(retained),
        len(values) - len(retained),
        iterations,
        float(mean(retained)),
        math.sqrt(pvariance(retained)),
        *bounds,
    )


@parametrize_snapshots
def test_sigma_clipped_baselines_match_reference(snapshots, tables):
    monthly_values = snapshots[tables].over_staged(
        "SELECT sensor_id, month, list(h) FROM staged GROUP BY ALL"
    )
    expected = [
        (sensor_id, month, *reference_clipped_stats(values))
        for sensor_id, month, values in monthly_values
    ]
    assert_same_rows(snapshots[tables].query("clipped_baselines"), expected)


def test_sigma_clipping_keeps_boundary_value_and_stops_after_ten_iterations(spark):
    boundary_values = [50.0] * 9 + [60.0]
    decaying_spikes = [0.0] * 10 + [round(100 / 2.4**step, 2) for step in range(12)]
    rows = [
        reading(NOON, value, sensor_id=sensor_id)
        for sensor_id, values in enumerate([boundary_values, decaying_spikes])
        for value in values
    ]
    boundary_stats, spike_stats = sorted(
        baselines.clipped_baselines(
            staging.stage_readings(create_df(spark, rows))
        ).collect()
    )

    assert (boundary_stats.dropped_count, boundary_stats.humidity_stddev) == (0, 3.0)
    assert (spike_stats.rounds, spike_stats.dropped_count) == (10, 10)


@parametrize_snapshots
def test_sensor_offsets_match_ten_iteration_reference(snapshots, side_by_side, tables):
    daily_sql = f"SELECT sensor_id, day, humidity_avg::DOUBLE FROM ({load_sql_definition('daily_summary')})"
    by_sensor = defaultdict(dict)
    by_day = defaultdict(dict)
    for sensor_id, day, humidity in snapshots[tables].sql(daily_sql)[1]:
        by_sensor[sensor_id][day] = by_day[day][sensor_id] = humidity
    offsets = dict.fromkeys(by_sensor, 0.0)
    for _ in range(10):
        day_effects = {
            day: fmean(value - offsets[key] for key, value in means.items())
            for day, means in by_day.items()
        }
        offsets = {
            key: fmean(value - day_effects[day] for day, value in means.items())
            for key, means in by_sensor.items()
        }
    all_means = [value for means in by_sensor.values() for value in means.values()]

    assert_same_rows(
        side_by_side(
            lambda tables: snapshots[tables].query("sensor_offsets").collect()
        ),
        [
            (key, len(means), fmean(means.values()), offsets[key] + fmean(all_means))
            for key, means in by_sensor.items()
        ],
    )


def test_detects_injected_drift_with_onset_and_rate(spark):
    rng = random.Random(6)
    first_day = date(2024, 1, 1)
    injected_drifts = {0: (80, 0.10), 1: (30, -0.06)}
    rows = []
    for sensor_id in range(42):
        (onset, rate), offset, noise = (
            injected_drifts.get(sensor_id, (0, 0)),
            rng.uniform(-10, 10),
            0,
        )
        for day_index in range({40: 5, 41: 20}.get(sensor_id, 200)):
            noise = 0.6 * noise + rng.gauss(0, 1)
            humidity = (
                50
                + 12 * math.sin(day_index / 40)
                + offset
                + noise
                + rate * max(0, day_index - onset)
            )
            rows.append((sensor_id, first_day + day_index * DAY, humidity))
    daily_df = create_df(spark, rows, "sensor_id bigint, day date, humidity_avg double")

    results = sorted(drift.detect_sensor_drift(daily_df).collect())

    assert [row.status for row in results] == ["drifting"] * 2 + ["stable"] * 38 + [
        "too_short",
        "inconclusive",
    ]
    assert all(
        row.drift_since is row.total_drift is row.drift_per_day is None
        for row in results[2:]
    )
    for row, (onset, rate) in zip(results, injected_drifts.values()):
        assert row.drift_per_day == pytest.approx(rate, rel=0.25)
        assert abs((row.drift_since - first_day).days - onset) <= 25


def test_peer_comparison_detects_drift_masked_by_local_weather(spark):
    rng = random.Random(13)
    first_day = date(2024, 1, 1)
    sensors_by_site = {
        site: range(10 * site, 10 * site + size)
        for site, size in enumerate([6, 6, 6, 6, 2, 1])
    }
    drift_rates = {0: 0.025, 15: -0.025, 40: 0.025}
    rows = []
    for sensor_ids in sensors_by_site.values():
        weather = 0
        for day_index in range(300):
            weather = 0.7 * weather + rng.gauss(0, 5)
            for sensor_id in sensor_ids:
                error = (
                    sensor_id % 7
                    + drift_rates.get(sensor_id, 0) * max(0, day_index - 100)
                    + rng.gauss(0, 1.4)
                )
                rows.append(
                    (sensor_id, first_day + day_index * DAY, 50 + weather + error)
                )
    daily_df = create_df(spark, rows, "sensor_id bigint, day date, humidity_avg double")

    results = {
        row.sensor_id: row for row in drift.detect_sensor_drift(daily_df).collect()
    }

    flagged = {
        sensor_id: row.status
        for sensor_id, row in results.items()
        if row.status in ("drifting", "suspect")
    }
    assert flagged == {0: "drifting", 15: "drifting", 40: "suspect", 41: "suspect"}
    assert [
        results[sensor_id].drift_per_day for sensor_id in drift_rates
    ] == pytest.approx(list(drift_rates.values()), rel=0.3)
    assert all(
        row.peer_count < len(sensors_by_site[sensor_id // 10])
        for sensor_id, row in results.items()
    )


@pytest.mark.parametrize(("sensors", "per_town"), [(90, 3), (18_000, 3), (600, 200)])
def test_peer_matching_has_high_recall_and_precision_across_fleet_sizes(
    spark, tmp_path, sensors, per_town
):
    rng = np.random.default_rng(0)
    days = np.datetime64("2024-01-01") + np.arange(90)
    weather = rng.normal(50, 5, (sensors // per_town, len(days))).repeat(
        per_town, axis=0
    )
    key_columns = {
        "sensor_id": np.arange(sensors).repeat(len(days)),
        "day": np.tile(days, sensors),
    }
    pq.write_table(
        pa.table(key_columns | {"humidity": rng.normal(weather, 1.2).ravel()}),
        tmp_path / "means",
        200_000,
    )

    residuals_df = peers.peer_residuals(spark.read.parquet(str(tmp_path / "means")))

    pairs = np.array(residuals_df.select(*peers.PAIR_KEY).distinct().collect())
    true_pairs = pairs[pairs[:, 0] // per_town == pairs[:, 1] // per_town]
    assert len(np.unique(true_pairs)) >= 0.99 * sensors
    assert 0.99 * len(pairs) <= len(true_pairs) == sensors * (per_town - 1) // 2


def create_daily_means_df(spark, humidity):
    """Create a DataFrame from a sensor-by-day matrix, skipping NaN entries (days without readings)."""
    sensor_index, day_index = np.nonzero(~np.isnan(humidity))
    columns = {
        "sensor_id": sensor_index,
        "day": np.datetime64("2024-01-01") + day_index,
        "humidity": humidity[sensor_index, day_index],
    }
    return spark.createDataFrame(pa.table(columns))


def test_majority_vote_of_all_peers_flags_drifting_third_of_large_site(spark):
    rng = np.random.default_rng(1)
    num_sensors = 60
    num_days = 120
    humidity = rng.normal(rng.normal(50, 5, num_days), 1.2, (num_sensors, num_days))
    humidity[::3] += 0.1 * np.maximum(0, np.arange(num_days) - 40)

    results = drift.detect_sensor_drift(
        create_daily_means_df(spark, humidity).withColumnRenamed(
            "humidity", "humidity_avg"
        )
    ).collect()

    flagged = {
        row.sensor_id for row in results if row.status in ("drifting", "suspect")
    }
    misclassified = flagged ^ set(range(0, num_sensors, 3))
    assert (sum(row.peer_count for row in results), len(misclassified)) == (
        num_sensors * (num_sensors - 1),
        0,
    )


def reference_peers(humidity):
    for peer_id, sensor_id in combinations(range(len(humidity)), 2):
        pair_values = humidity[[sensor_id, peer_id]]
        pair_values = pair_values[:, ~np.isnan(pair_values).any(axis=0)]
        sensor_diff, peer_diff = np.diff(pair_values)
        is_correlated = 2 * sensor_diff @ peer_diff > peers.MIN_CORRELATION * (
            sensor_diff @ sensor_diff + peer_diff @ peer_diff
        )
        if is_correlated and pair_values.shape[1] >= peers.MIN_COMMON_DAYS:
            yield sensor_id, peer_id


def generate_correlated_humidity(seed, num_sensors, num_days):
    """Generate a humidity matrix whose daily changes have a correlation of 0.8 within each three-sensor site."""
    rng = np.random.default_rng(seed)
    return rng.normal(
        rng.normal(50, 4, (num_sensors // 3, num_days)).repeat(3, axis=0), 2
    )


@pytest.mark.parametrize("sensors", [90, 18_000])
@pytest.mark.parametrize("days", [peers.MIN_COMMON_DAYS, 40])
def test_peer_matching_near_thresholds_is_independent_of_other_sensors(
    spark, sensors, days
):
    target_humidity = generate_correlated_humidity(2, 90, days)
    means_df = create_daily_means_df(
        spark,
        np.vstack(
            [target_humidity, generate_correlated_humidity(3, sensors - 90, days)]
        ),
    )

    actual = (
        peers.peer_residuals(means_df)
        .where("sensor_id < 90")
        .select(*peers.PAIR_KEY)
        .distinct()
        .collect()
    )

    expected = set(reference_peers(target_humidity))
    assert len(actual) == len(expected) > 45
    assert set(map(tuple, actual)) == expected


def test_peer_residuals_with_missing_days_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(peers, "_BLOCK_SENSORS", 7)
    rng = np.random.default_rng(4)
    humidity = generate_correlated_humidity(5, 90, 50)
    humidity[:60][rng.random((60, 50)) < 0.2] = np.nan
    humidity[-2:] = 50
    # Two sensors at different sites that correlate only because of a shared level shift across an outage.
    humidity[[60, 63], 20:] += np.where(np.arange(30) < 5, np.nan, 90)

    actual = peers.peer_residuals(create_daily_means_df(spark, humidity)).collect()

    expected_pairs = set(reference_peers(humidity))
    assert (63, 60) in expected_pairs
    assert sorted(map(tuple, actual)) == [
        (sensor_id, peer_id, date(2024, 1, 1) + day_index * DAY, residual)
        for sensor_id, peer_id in sorted(expected_pairs)
        for day_index, residual in enumerate(humidity[sensor_id] - humidity[peer_id])
        if not np.isnan(residual)
    ]


def test_recall_and_precision_for_drift_injected_into_sample_readings(spark, data_root):
    readings_df = snapshot.readings(spark, str(data_root / "sf0.1"))
    by_sensor = marts.daily_summary(staging.stage_readings(readings_df)).groupBy(
        "sensor_id"
    )
    eligible_df = by_sensor.agg(
        count("*").alias("days"), percentile_approx("day", 0.3).alias("since")
    )
    eligible_df = eligible_df.where("days >= 120")
    targets_df = eligible_df.orderBy(xxhash64("sensor_id")).limit(3)
    drift_offset = (
        greatest(date_diff("read_at", "since"), lit(0)) * 25 / (0.7 * col("days"))
    )
    drifted_df = readings_df.join(targets_df, "sensor_id", "left")
    drifted_df = drifted_df.withColumn(
        "humidity_percent", col("humidity_percent") + zeroifnull(drift_offset)
    )

    flagged_df = drift.detect_sensor_drift(
        marts.daily_summary(staging.stage_readings(drifted_df))
    ).where("status IN ('drifting', 'suspect')")

    flagged, expected = (
        {row.sensor_id for row in df.collect()} for df in (flagged_df, targets_df)
    )
    assert len(expected) == 3 < eligible_df.count() / 3
    assert expected <= flagged and len(expected) >= 0.75 * len(flagged)


@parametrize_snapshots
def test_every_sensor_with_readings_gets_a_drift_status(
    snapshots, side_by_side, tables
):
    rows = side_by_side(
        lambda tables: snapshots[tables].query("sensor_drift_detection").collect()
    )
    expected = snapshots[tables].over_staged(
        "SELECT sensor_id, count(DISTINCT read_at_local::DATE) AS days, days < 14 FROM staged GROUP BY sensor_id"
    )
    assert_same_rows(
        [(row.sensor_id, row.day_count, row.status == "too_short") for row in rows],
        expected,
    )


def generate_weather_readings():
    """Generate four readings a day for 40 days, with AR(1) noise around each sensor's baseline humidity."""
    rng, rows = random.Random(9), []
    for sensor_id in range(30):
        baseline, noise = rng.uniform(45, 62), 0
        for step in range(160):
            noise = 0.8 * noise + rng.gauss(0, 3)
            rows.append(
                reading(
                    LOCAL_MIDNIGHT + (6 * step + 4) * HOUR,
                    baseline + noise,
                    sensor_id=sensor_id,
                )
            )
    return rows


@pytest.mark.parametrize(
    "train", [forecast.forecast_humidity, forecast.forecast_humid_days]
)
def test_forecast_beats_naive_baseline_without_data_leakage(spark, tmp_path, train):
    cutoff = LOCAL_MIDNIGHT + 34 * DAY
    perturbed_rows = [
        row._replace(humidity_percent=5.0) if row.read_at >= cutoff else row
        for row in generate_weather_readings()
    ]

    original = train(
        staging.stage_readings(create_df(spark, generate_weather_readings())),
        HOLDOUT_DATE_RANGE,
        str(tmp_path / "usual"),
    )
    perturbed = train(
        staging.stage_readings(create_df(spark, perturbed_rows).repartition(3)),
        HOLDOUT_DATE_RANGE,
        str(tmp_path / "other"),
    )

    holdout_count, model_error, naive_error = original.errors.first()
    assert holdout_count == 300 and model_error < naive_error
    assert (
        forecast.LinearModel.load(spark, str(tmp_path / "usual" / "model"))
        == original.model
        == perturbed.model
    )
    before, after = (
        {
            row[:2]: row[-1]
            for row in evaluation.forecasts.collect()
            if row.day <= cutoff.date()
        }
        for evaluation in (original, perturbed)
    )
    assert before == after


@pytest.mark.parametrize(
    "train", [forecast.forecast_humidity, forecast.forecast_humid_days]
)
def test_forecast_beats_naive_baseline_on_sample_fleet(
    spark, data_root, tmp_path, train
):
    staged_df = snapshot.staged_readings(spark, str(data_root / "sf0.1"))
    errors_df = train(
        staged_df, (date(2024, 10, 25), date(2024, 11, 7)), str(tmp_path)
    ).errors
    holdout_count, model_error, naive_error = errors_df.first()
    assert holdout_count > 1000 and model_error < naive_error


@parametrize_snapshots
@pytest.mark.parametrize(
    ("name", "highest"), [("humidity_forecast_next_day", 100), ("humid_day_risk", 1)]
)
def test_forecasts_cover_holdout_days_with_previous_day_readings(
    snapshots, side_by_side, tables, name, highest
):
    rows = side_by_side(
        lambda tables, name, highest: snapshots[tables].query(name).collect()
    )
    sensor_days = set(
        snapshots[tables].over_staged(
            "SELECT sensor_id, read_at_local::DATE FROM staged"
        )
    )
    holdout = {
        (key, day)
        for key, day in sensor_days
        if date(2024, 10, 25) <= day <= date(2024, 11, 7)
    }

    assert_same_rows(
        [row[:2] for row in rows],
        {(key, day) for key, day in holdout if (key, day - DAY) in sensor_days},
    )
    assert all(0 <= row[-1] <= highest for row in rows)


def generate_daily_cycle_readings(sensor_id, amplitude, peak_hour, level=15):
    celsius = [
        level + round(amplitude * math.cos((hour - peak_hour) * math.pi / 12), 2)
        for hour in range(24)
    ]
    return [
        reading(LOCAL_MIDNIGHT + hour * HOUR, 50.0, celsius[hour], sensor_id=sensor_id)
        for hour in range(24)
    ]


def assert_clusters_converged(rows, profiles):
    by_cluster = defaultdict(list)
    for row in rows:
        by_cluster[row.cluster_id].append(profiles[row.sensor_id])
    centroids = {
        cluster_id: np.mean(members, axis=0)
        for cluster_id, members in by_cluster.items()
    }

    assert sorted(row.sensor_id for row in rows) == sorted(profiles)
    assert sorted(centroids) == list(range(min(4, len(profiles))))
    for row in rows:
        profile = profiles[row.sensor_id]
        assert row.daily_swing == pytest.approx(np.ptp(profile))
        assert row.distance == pytest.approx(
            np.linalg.norm(profile - centroids[row.cluster_id]), abs=1e-8
        )
        assert all(
            np.linalg.norm(profile - centroid) > row.distance - 0.01
            for centroid in centroids.values()
        )


@parametrize_snapshots
def test_sensors_are_assigned_to_nearest_centroid(snapshots, side_by_side, tables):
    hourly_means = snapshots[tables].over_staged(
        "SELECT sensor_id, list(mean ORDER BY hour) FROM"
        " (SELECT sensor_id, hour(read_at_local) AS hour, avg(c) AS mean FROM staged GROUP BY ALL)"
        " GROUP BY sensor_id HAVING count(*) = 24"
    )
    rows = side_by_side(
        lambda tables: snapshots[tables].query("sensor_profile_clusters").collect()
    )
    assert_clusters_converged(
        rows,
        {
            sensor_id: np.array(means) - np.mean(means)
            for sensor_id, means in hourly_means
        },
    )


def test_clustering_separates_room_types_regardless_of_partitioning(spark):
    rng = random.Random(10)
    room_types = [(0.2, 15), (3, 15), (8, 14), (4, 3)]
    rows = [
        row
        for sensor_id in range(60)
        for row in generate_daily_cycle_readings(
            sensor_id,
            room_types[sensor_id % 4][0] + rng.uniform(-0.2, 0.2),
            room_types[sensor_id % 4][1],
        )
    ]
    first, second = (
        sorted(
            clusters.cluster_daily_profiles(
                staging.stage_readings(
                    create_df(spark, rows).repartition(num_partitions)
                )
            ).collect()
        )
        for num_partitions in (1, 7)
    )

    assert_same_rows(first, second)
    assert (
        len({(row.sensor_id % 4, row.cluster_id) for row in first})
        == len({row.cluster_id for row in first})
        == 4
    )


def test_single_outlier_profile_is_selected_as_initial_centroid(spark):
    amplitude = when(col("id") == 4321, 40.0).otherwise(col("id") / 1e6)
    profiles_df = spark.range(8000).select(
        array(amplitude, -amplitude, *[lit(0.0)] * 22).alias("profile")
    )
    centroids = clusters._first_centres(profiles_df, 4)
    assert centroids[-1][0] == 40 and np.array_equal(
        centroids, clusters._first_centres(profiles_df.repartition(5), 4)
    )


def test_clustering_converges_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(
        clusters, "_first_centres", lambda *_: np.outer([0, 100, 200, 300], np.ones(24))
    )
    by_sensor = {
        sensor_id: generate_daily_cycle_readings(sensor_id, 1.5**sensor_id / 3, 15)
        for sensor_id in range(9)
    }
    staged_df = staging.stage_readings(
        create_df(spark, [row for rows in by_sensor.values() for row in rows])
    )
    celsius = {
        sensor_id: np.array([row.temperature_c for row in rows])
        for sensor_id, rows in by_sensor.items()
    }

    results = clusters.cluster_daily_profiles(staged_df).collect()

    assert_clusters_converged(
        results,
        {sensor_id: values - values.mean() for sensor_id, values in celsius.items()},
    )


def test_profiles_differing_only_in_mean_share_a_cluster(spark):
    rows = [
        *generate_daily_cycle_readings(1, 2, 15, level=3),
        *generate_daily_cycle_readings(2, 2, 15, level=21),
        *generate_daily_cycle_readings(3, 6, 15),
    ]
    results = sorted(
        clusters.cluster_daily_profiles(
            staging.stage_readings(create_df(spark, rows))
        ).collect()
    )
    assert [row.cluster_id for row in results] == [0, 0, 1]
