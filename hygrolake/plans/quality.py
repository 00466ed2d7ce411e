"""Data quality tests for the raw table, the staging view and the marts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hygrolake.functions.times import (
    interval_between,
    timestamp_ntz_literal,
    seconds_between,
)
from hygrolake.operators.gaps import gaps
from hygrolake.plans.warehouse import STAGING, Warehouse
from hygrolake.runtime import run_concurrently
from hygrolake.settings import EXTREME_DAYS, FAHRENHEIT_RANGE, MAX_GAP, MAX_SILENCE
from hygrolake.sources.storage import overwrite_table
from hygrolake.sources.tables import MEASURES

log = logging.getLogger(__name__)

GAP_LOOKBACK = timedelta(days=7)

# Allows for the error from rounding both temperatures to two decimal places.
_FAHRENHEIT_TOLERANCE = Decimal("0.02")

_RESULT_SCHEMA = (
    "model string, column_name string, test_name string, failures bigint, status string"
)


class DataTestError(AssertionError):
    """Raised when stored data violates a constraint that downstream consumers rely on."""


@dataclass(frozen=True)
class DataTestReport:
    """The pass/fail outcome of a test run and its stored result rows."""

    rows: DataFrame
    passed: bool


def source_freshness(
    readings: DataFrame,
    now: datetime,
    warn_after: timedelta = MAX_GAP,
    error_after: timedelta = MAX_SILENCE,
) -> DataFrame:
    """Classify the age of each sensor's latest raw reading as pass, warn or error. All-null timestamps are an error."""
    age = interval_between("max_loaded_at", timestamp_ntz_literal(now))
    status = (
        when(age.isNull() | (age > error_after), "error")
        .when(age > warn_after, "warn")
        .otherwise("pass")
    )
    return (
        readings.groupBy("sensor_id")
        .agg(F.max("read_at").alias("max_loaded_at"))
        .withColumns(
            {
                "age_seconds": seconds_between(
                    "max_loaded_at", timestamp_ntz_literal(now)
                ),
                "status": status,
            }
        )
    )


def recent_gaps(
    staged: DataFrame,
    now: datetime,
    lookback: timedelta = GAP_LOOKBACK,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Find downtime: gaps longer than `max_gap` between a sensor's consecutive readings in the lookback window."""
    recent = staged.where(col("read_at_utc") >= timestamp_ntz_literal(now - lookback))
    return gaps(recent, ["sensor_id"], "read_at_utc", max_gap)


def check_downtime(staged: DataFrame, now: datetime, path: str) -> DataTestReport:
    """Write the gaps to `<path>/recent_gaps`; the test passes only if there are none."""
    gaps_df = overwrite_table(recent_gaps(staged, now), f"{path}/recent_gaps")
    return _log_report("Downtime test", DataTestReport(gaps_df, gaps_df.isEmpty()))


def validate_unique_key(mart: DataFrame, column: str) -> DataFrame:
    """Return a mart after checking that `column` is non-null and unique per sensor."""
    if (
        violation := mart.groupBy("sensor_id", column)
        .count()
        .where(isnull(column) | (col("count") > 1))
        .first()
    ):
        raise DataTestError(
            f"{column} is null or occurs twice for a sensor: {violation}"
        )
    return mart


@dataclass(frozen=True)
class DataTest:
    """A data test on selected columns of a model. `count_failures` returns a failure count per column."""

    model: str
    columns: Sequence[str]
    name: str
    count_failures: Callable[[DataFrame, Sequence[str], datetime], Sequence[int]]

    def run(self, warehouse: Warehouse, now: datetime) -> list[dict]:
        """Return one result per column. Exceptions are reported as status `error`, so other tests still complete."""
        try:
            counts = self.count_failures(warehouse.model(self.model), self.columns, now)
            statuses = ["fail" if count else "pass" for count in counts]
        except Exception:
            log.exception("Test %s on %s could not run", self.name, self.model)
            counts, statuses = [None] * len(self.columns), ["error"] * len(self.columns)
        return [
            {
                "model": self.model,
                "column_name": column,
                "test_name": self.name,
                "failures": count,
                "status": status,
            }
            for column, count, status in zip(self.columns, counts, statuses)
        ]


def _count_nulls(
    model: DataFrame, columns: Sequence[str], _: datetime
) -> Sequence[int]:
    return model.agg(*(count_if(isnull(column)) for column in columns)).first()


def _count_duplicates(
    model: DataFrame, columns: Sequence[str], _: datetime
) -> Sequence[int]:
    key_counts = (
        model.where(isnotnull(column)).groupBy("sensor_id", column).count()
        for column in columns
    )
    return [df.where(col("count") > 1).count() for df in key_counts]


def _count_gaps(model: DataFrame, _: Sequence[str], now: datetime) -> Sequence[int]:
    return [recent_gaps(model, now).count()]


DATA_TESTS = [
    DataTest(
        STAGING, ["read_at_utc", "read_at_local", *MEASURES], "not_null", _count_nulls
    ),
    DataTest(STAGING, ["read_at_utc"], "no_recent_gaps", _count_gaps),
    DataTest("daily_summary", ["day"], "not_null", _count_nulls),
    DataTest("daily_summary", ["day"], "unique", _count_duplicates),
    DataTest("monthly_summary", ["month"], "not_null", _count_nulls),
    DataTest("monthly_summary", ["month"], "unique", _count_duplicates),
]


def run_data_tests(warehouse: Warehouse, now: datetime) -> DataTestReport:
    """Run every data test on the built models and write the results to `<warehouse.path>/test_results`."""
    spark = warehouse.spark
    results_per_test = run_concurrently(
        spark, *(partial(test.run, warehouse, now) for test in DATA_TESTS)
    )
    results = [result for results in results_per_test for result in results]
    results_df = spark.createDataFrame(pa.Table.from_pylist(results), _RESULT_SCHEMA)
    stored_df = overwrite_table(
        results_df.coalesce(1), f"{warehouse.path}/test_results"
    )
    return _log_report(
        "Data tests",
        DataTestReport(
            stored_df, all(result["status"] == "pass" for result in results)
        ),
    )


def value_domain_checks(warehouse: Warehouse) -> DataFrame:
    """Check the models' expected but unenforced value ranges, and that Fahrenheit and Celsius values agree."""
    actual_f = col("temperature_f")
    expected_f = col("temperature_c") * Decimal("1.8") + 32
    results = [
        run_row_checks(
            warehouse.model(STAGING).where(actual_f.isNotNull()),
            {
                "fahrenheit_range": actual_f.between(*FAHRENHEIT_RANGE),
                "fahrenheit_formula": F.abs(actual_f - expected_f)
                <= _FAHRENHEIT_TOLERANCE,
            },
        ),
        run_row_checks(
            warehouse.model("hourly_profile"),
            {
                "month_range": col("month_num").between(1, 12),
                "hour_range": col("hour_of_day").between(0, 23),
            },
        ),
        run_row_checks(
            warehouse.model("extreme_days"),
            {
                "category_values": col("category").isin(
                    "coldest", "hottest", "most_humid"
                ),
                "rank_range": col("rank").between(1, EXTREME_DAYS),
            },
        ),
    ]
    return reduce(DataFrame.union, results)


def run_row_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count `checked_rows` and `failures` for every `check_name` in one pass. A null condition counts as a failure."""
    counts = [
        struct(
            lit(name).alias("check_name"),
            F.count("*").alias("checked_rows"),
            (F.count("*") - count_if(condition)).alias("failures"),
        )
        for name, condition in checks.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _log_report(label: str, report: DataTestReport) -> DataTestReport:
    log.log(
        logging.INFO if report.passed else logging.WARNING,
        "%s: %s",
        label,
        "pass" if report.passed else "fail",
    )
    return report
