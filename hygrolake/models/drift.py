"""Detect calibration drift in humidity sensors.

Each sensor is compared with the fleet and with each of its peers. A ramp, constant until a change
point and linear afterwards, is fitted to the residuals of each comparison. The fleet comparison is
always available, but local weather masks all but large drifts. A peer shares that weather and
reveals small drifts, but a single peer cannot identify which of the two sensors is at fault.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    percentile_approx,
    signum,
    some,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from hygrolake.models.calibration import daily_humidity, with_residuals
from hygrolake.models.peers import PAIR_KEY, peer_residuals
from hygrolake.operators.joins import lookup_join
from hygrolake.runtime import run_concurrently
from hygrolake.sources.scratch import materialize

# Thresholds for a significant ramp: days of data, standard errors from zero, and total drift in
# percentage points (the typical tolerance of a humidity sensor).
MIN_DRIFT_DAYS = 14
MIN_DRIFT_SCORE = 4.0
MIN_TOTAL_DRIFT = 2.0

# A sensor is classified as stable only if a drift of this many percentage points, in total or per
# year, is ruled out by this many standard errors.
RELEVANT_DRIFT = 5.0
STABLE_SCORE = 2.0

_MAX_AUTOCORRELATION = 0.9
_RAMP_PARAMETERS = 3
_NOISE_FLOOR = 1e-9
_SIGNED_COLUMNS = ["drift_per_day", "total_drift", "drift_score"]


def detect_sensor_drift(daily: DataFrame) -> DataFrame:
    """Return one row per sensor in the daily summary, with its drift `status`.

    - `drifting`: most of the evidence shows drift, confirmed by the fleet or at least two peers.
    - `suspect`: it diverges from a single peer, and either sensor may be at fault.
    - `stable`: the data rule out a relevant drift.
    - `inconclusive`: no drift was detected, but the data are too noisy to rule it out.
    - `too_short`: it has too few days to fit a ramp.

    `peer_id` is the peer giving the most precise comparison, or null for the fleet. `drift_limit` is an
    upper bound on drift in percentage points. For the first two statuses, the other columns are weighted
    means over its ramps: start date, percentage points per day and in total, and standard errors from zero.
    """
    daily_means = daily_humidity(daily)
    fleet_scores, peer_scores = run_concurrently(
        daily.sparkSession,
        lambda: _score_ramps(
            _fit_ramps(
                with_residuals(daily_means).withColumn(
                    "peer_id", lit(None).cast("bigint")
                )
            )
        ),
        lambda: _score_ramps(_fit_ramps(peer_residuals(daily_means))),
    )
    reversed_peer_scores = peer_scores.withColumns(
        {
            "sensor_id": col("peer_id"),
            "peer_id": col("sensor_id"),
            **{name: -col(name) for name in _SIGNED_COLUMNS},
        }
    )
    evidence = materialize(
        _aggregate_drift_evidence(
            fleet_scores.union(peer_scores).union(reversed_peer_scores)
        )
    )

    is_drifting = col("departs") & col("is_confirmed")
    drifting_sensors = evidence.where(is_drifting).select(
        col("sensor_id").alias("other"), lit(True).alias("other_drifts")
    )
    is_flagged = is_drifting | (col("departs") & isnull("other_drifts"))
    status = (
        when(isnull("drift_score"), "too_short")
        .when(is_drifting, "drifting")
        .when(is_flagged, "suspect")
        .when(col("drift_limit") < RELEVANT_DRIFT, "stable")
        .otherwise("inconclusive")
    )
    estimates = [
        when(is_flagged, col(name)).alias(name)
        for name in ["drift_since", *_SIGNED_COLUMNS]
    ]
    return lookup_join(
        evidence.withColumn("other", coalesce("peer_id", "sensor_id")),
        drifting_sensors,
        "other",
    ).select(
        "sensor_id",
        "day_count",
        "peer_count",
        status.alias("status"),
        "peer_id",
        "drift_limit",
        *estimates,
    )


def _aggregate_drift_evidence(comparisons: DataFrame) -> DataFrame:
    """Aggregate drift evidence per sensor, weighting each comparison by the precision of its slope estimate."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("precision")) / F.sum("precision")

    is_significant = (F.abs("drift_score") >= MIN_DRIFT_SCORE) & (
        F.abs("total_drift") >= MIN_TOTAL_DRIFT
    )
    direction = when(is_significant, signum("drift_score")).otherwise(0)
    total_drift_bound = F.abs(
        weighted_mean(col("total_drift"))
    ) + STABLE_SCORE * weighted_mean(col("total_error"))
    # The slope of a linear fit has variance 12 / precision.
    annual_drift_bound = STABLE_SCORE * 365 * sqrt(12 / F.max("precision"))
    return comparisons.groupBy("sensor_id").agg(
        F.max("day_count").alias("day_count"),
        count("peer_id").alias("peer_count"),
        (F.abs(weighted_mean(direction)) > 0.5).alias("departs"),
        (
            (count_if(is_significant) > 1) | some(is_significant & isnull("peer_id"))
        ).alias("is_confirmed"),
        F.max(struct("precision", "peer_id"))["peer_id"].alias("peer_id"),
        greatest(total_drift_bound, annual_drift_bound).alias("drift_limit"),
        date_from_unix_date(
            F.round(weighted_mean(unix_date("drift_since"))).cast("int")
        ).alias("drift_since"),
        *(weighted_mean(col(name)).alias(name) for name in _SIGNED_COLUMNS),
    )


def _score_ramps(ramps: DataFrame) -> DataFrame:
    """Compute the magnitude and significance of each ramp.

    Noise is floored at the median, because estimates from short series are unreliable.
    """
    ramps = materialize(ramps)
    median_noise = ramps.agg(percentile_approx("noise", 0.5)).first()[0] or 0
    noise = greatest("noise", lit(max(median_noise, _NOISE_FLOOR)))
    slope = col("fit.slope")
    return ramps.select(
        *PAIR_KEY,
        "day_count",
        col("fit.since").alias("drift_since"),
        slope.alias("drift_per_day"),
        (slope * date_diff("last_day", "fit.since")).alias("total_drift"),
        (slope * sqrt(col("fit.ramp_spread") / noise)).alias("drift_score"),
        (
            sqrt(noise / col("fit.ramp_spread")) * date_diff("last_day", "fit.since")
        ).alias("total_error"),
        (col("day_count") ** 3 / noise).alias("precision"),
    )


def _fit_ramps(residuals: DataFrame) -> DataFrame:
    """Fit a least-squares ramp to each comparison's daily residuals and return it in the `fit` column.

    Every day is a candidate change point. Reverse cumulative sums give each candidate's fit, so the
    search needs only one sort. `noise` is the unexplained variance, inflated by an AR(1) correction
    because humid weather persists for days.
    """
    t = unix_date("day").cast("double")
    y = col("departure")
    descending_window = Window.partitionBy(*PAIR_KEY).orderBy(desc("day"))
    suffix_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms = {"n": lit(1), "t": t, "tt": t * t, "y": y, "ty": t * y}
    with_sums = residuals.withColumns(
        {
            **{
                f"later_{name}": F.sum(term).over(suffix_window)
                for name, term in terms.items()
            },
            "days": count("*").over(full_window),
            "mean": avg(y).over(full_window),
            "step": when(
                lag(t).over(descending_window) == t + 1,
                lag(y).over(descending_window) - y,
            ),
        }
    )

    sum_n, sum_t, sum_tt, sum_y, sum_ty = (col(f"later_{name}") for name in terms)
    ramp_sum = sum_t - sum_n * t
    ramp_sum_squares = (
        sum_tt - 2 * t * sum_t + sum_n * t * t - ramp_sum**2 / col("days")
    )
    sum_cross_products = sum_ty - t * sum_y - ramp_sum * col("mean")
    fit = struct(
        (sum_cross_products**2 / ramp_sum_squares).alias("explained"),
        col("day").alias("since"),
        (sum_cross_products / ramp_sum_squares).alias("slope"),
        ramp_sum_squares.alias("ramp_spread"),
    )
    best_fits = with_sums.groupBy(*PAIR_KEY).agg(
        count("*").alias("day_count"),
        F.max("day").alias("last_day"),
        F.max(when(sum_n >= MIN_DRIFT_DAYS, fit)).alias("fit"),
        (var_pop(y) * count("*")).alias("spread"),
        var_pop("step").alias("step_variance"),
    )

    variance = try_divide(
        F.abs(col("spread") - col("fit.explained")), col("day_count") - _RAMP_PARAMETERS
    )
    autocorrelation = 1 - try_divide("step_variance", 2 * variance)
    autocorrelation = least(
        greatest(autocorrelation, lit(0)), lit(_MAX_AUTOCORRELATION)
    )
    return best_fits.withColumn(
        "noise", variance * (1 + autocorrelation) / (1 - autocorrelation)
    )
