"""Next-day forecasts of mean humidity and the probability of high humidity.

One model is shared by the whole fleet, so a sensor gets forecasts from its second day onwards.
Sensor-specific behaviour is captured by features based on its historical averages.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    exp,
    expr,
    greatest,
    hour,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sqrt,
    when,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.measures import rounded_mean
from hygrolake.plans.staging import local_day
from hygrolake.runtime import run_concurrently
from hygrolake.settings import HIGH_HUMIDITY, HUMIDITY_RANGE
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import single_row_df, overwrite_table

log = logging.getLogger(__name__)

EVENING_START_HOUR = 20
HELD_OUT_DAYS = 14

# Features are SQL expressions over the output of `build_daily_features`.
MEAN_FEATURES = {
    "above_usual": "previous_humidity - usual_humidity",
    "evening_rise": "coalesce(previous_evening_rise - usual_evening_rise, 0)",
    "last_change": "coalesce(previous_humidity - humidity_before_that, 0)",
    "peak_rise": "(previous_peak - previous_humidity) - (usual_peak - usual_humidity)",
}
RISK_FEATURES = {
    **MEAN_FEATURES,
    "previous_humidity": "previous_humidity",
    "usual_swing": "usual_peak - usual_humidity",
    "previous_humid": "int(previous_humid)",
    "usually_humid": "usually_humid",
}

# A small ridge penalty keeps the fit well defined when features are collinear, as they are on small datasets.
_RIDGE_PENALTY = 1e-3
# Round weights so that forecasts do not depend on task completion order.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named feature, evaluated as a column expression and stored as JSON."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        features: Mapping[str, str],
        label: Column,
    ) -> "LinearModel":
        """Fit with one of MLlib's linear estimators."""
        vector = array_to_vector(
            array(*(expr(feature).cast("double") for feature in features.values()))
        )
        fitted = estimator.fit(
            train_df.select(
                vector.alias("features"), label.cast("double").alias("label")
            )
        )
        weights = (
            round(float(weight), _WEIGHT_DECIMALS) for weight in fitted.coefficients
        )
        return cls(
            round(fitted.intercept, _WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        terms = spark.read.json(path).first().asDict()
        return cls(terms.pop("intercept"), terms)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to `path` as JSON, overwriting any existing model."""
        terms = {
            name: lit(value)
            for name, value in {"intercept": self.intercept, **self.weights}.items()
        }
        single_row_df(spark).select(*alias_columns(terms)).write.mode("overwrite").json(
            path
        )

    def score(self, features: Mapping[str, str]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return sum(
            (weight * expr(features[name]) for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Evaluation:
    """A model, its forecasts for the held-out days, and error metrics for the model and a no-change baseline."""

    model: LinearModel
    forecasts: DataFrame
    errors: DataFrame


def build_daily_features(staged: DataFrame) -> DataFrame:
    """Build one feature row per sensor and local day that follows a day with readings.

    Only the labels, `actual_humidity` and `is_humid`, come from the day itself, and are null until it has
    readings. All features use data from earlier days.
    """
    evening_humidity = when(
        hour("read_at_local") >= EVENING_START_HOUR, col("humidity_percent")
    )
    daily_stats = staged.groupBy("sensor_id", local_day()).agg(
        rounded_mean("humidity_percent").alias("humidity"),
        F.max("humidity_percent").alias("peak"),
        (rounded_mean(evening_humidity) - rounded_mean("humidity_percent")).alias(
            "evening_rise"
        ),
        (F.max("humidity_percent") >= HIGH_HUMIDITY).alias("humid"),
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("day")
    expanding_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_day = date_add("day", 1)
    has_label = lead("day").over(sensor_window) == next_day
    numeric_columns = ["humidity", "peak", "evening_rise"]
    return daily_stats.select(
        "sensor_id",
        "day",
        when(has_label, lead("humidity").over(sensor_window)).alias("actual_humidity"),
        when(has_label, lead("humid").over(sensor_window)).alias("is_humid"),
        *(col(name).alias(f"previous_{name}") for name in ["humid", *numeric_columns]),
        *(
            avg(name).over(expanding_window).alias(f"usual_{name}")
            for name in numeric_columns
        ),
        lag("humidity").over(sensor_window).alias("humidity_before_that"),
        avg(col("humid").cast("int")).over(expanding_window).alias("usually_humid"),
    ).withColumn("day", next_day)


def forecast_humidity(
    staged: DataFrame, held_out: tuple[date, date], path: str
) -> Evaluation:
    """Fit the day-over-day change in mean humidity on days before `held_out`, then forecast the held-out days.

    Writes the model to `<path>/model` and its error metrics to `<path>/errors`. Falls back to a
    no-change forecast when there is no usable training data.
    """
    train_df, test_df = _train_test_split(staged, held_out)
    previous = col("previous_humidity")
    actual = col("actual_humidity")
    model = LinearModel(0.0, {})
    if not train_df.where(actual != previous).isEmpty():
        regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
        model = LinearModel.fit(regression, train_df, MEAN_FEATURES, actual - previous)
    forecasts = test_df.select(
        "sensor_id", "day", previous, actual, _predicted_humidity(model)
    )
    metrics = {
        "model_rmse": sqrt(
            _mean_squared_error("predicted_humidity", "actual_humidity")
        ),
        "no_change_rmse": sqrt(
            _mean_squared_error("previous_humidity", "actual_humidity")
        ),
    }
    return _evaluate(model, forecasts, metrics, path)


def forecast_humid_days(
    staged: DataFrame, held_out: tuple[date, date], path: str
) -> Evaluation:
    """Like `forecast_humidity`, but forecast the probability that a day has a high-humidity reading.

    Unless the training data contain both classes, falls back to a model that favours the previous day's class.
    """
    train_df, test_df = _train_test_split(staged, held_out)
    model = LinearModel(-2.0, {"previous_humid": 4.0})
    if train_df.select("is_humid").distinct().count() > 1:
        model = LinearModel.fit(
            LogisticRegression(regParam=_RIDGE_PENALTY),
            train_df,
            RISK_FEATURES,
            col("is_humid"),
        )
    forecasts = test_df.select(
        "sensor_id", "day", "previous_humid", "is_humid", _probability(model)
    )
    metrics = {
        "model_mse": _mean_squared_error("probability", "is_humid"),
        "no_change_mse": _mean_squared_error("previous_humid", "is_humid"),
    }
    return _evaluate(model, forecasts, metrics, path)


def forecast_day(
    staged: DataFrame, day: date, mean_model: LinearModel, risk_model: LinearModel
) -> DataFrame:
    """Forecast mean humidity and high-humidity probability for a local day, which may have no readings yet.

    Covers every sensor that reported on the previous day.
    """
    features_df = build_daily_features(staged).where(col("day") == day)
    return features_df.select(
        "sensor_id", "day", _predicted_humidity(mean_model), _probability(risk_model)
    )


def held_out_date_range(today: date, n_days: int = HELD_OUT_DAYS) -> tuple[date, date]:
    """Return the inclusive date range of the last `n_days` complete days, used for model evaluation."""
    return today - timedelta(days=n_days), today - timedelta(days=1)


def _predicted_humidity(model: LinearModel) -> Column:
    lower_bound, upper_bound = map(lit, HUMIDITY_RANGE)
    raw_prediction = col("previous_humidity") + model.score(MEAN_FEATURES)
    return least(greatest(raw_prediction, lower_bound), upper_bound).alias(
        "predicted_humidity"
    )


def _probability(model: LinearModel) -> Column:
    return (1 / (1 + exp(-model.score(RISK_FEATURES)))).alias("probability")


def _train_test_split(
    staged: DataFrame, held_out: tuple[date, date]
) -> tuple[DataFrame, DataFrame]:
    labelled_df = materialize(
        build_daily_features(staged).where(isnotnull("actual_humidity"))
    )
    return labelled_df.where(col("day") < held_out[0]), labelled_df.where(
        col("day").between(*held_out)
    )


def _mean_squared_error(prediction_col: str, label_col: str) -> Column:
    return avg(
        (col(prediction_col).cast("double") - col(label_col).cast("double")) ** 2
    )


def _evaluate(
    model: LinearModel, forecasts: DataFrame, metrics: Mapping[str, Column], path: str
) -> Evaluation:
    spark = forecasts.sparkSession
    _, metrics_df = run_concurrently(
        spark,
        lambda: model.save(spark, f"{path}/model"),
        lambda: overwrite_table(
            forecasts.agg(count("*").alias("held_out_rows"), *alias_columns(metrics)),
            f"{path}/errors",
        ),
    )
    log.info("Errors of the model in %s: %s", path, metrics_df.first().asDict())
    return Evaluation(model, forecasts, metrics_df)
