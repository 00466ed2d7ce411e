"""Build the staging view and the five marts in dependency order."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)

from hygrolake.plans import marts, staging, streaks
from hygrolake.runtime import run_concurrently
from hygrolake.sources.files import exists
from hygrolake.sources.publishing import Catalog, replace_table
from hygrolake.sources.storage import single_row_df

log = logging.getLogger(__name__)

STAGING = "stg_readings"


@dataclass(frozen=True)
class Mart:
    """A materialized model: its parent, a transform of the parent and today's date, and the sort order per sensor."""

    parent: str
    define: Callable[[DataFrame, date], DataFrame]
    order: Sequence[str] = ()


MARTS = {
    "daily_summary": Mart(
        STAGING, lambda staged, _: marts.daily_summary(staged), ["day"]
    ),
    "monthly_summary": Mart(
        STAGING, lambda staged, _: marts.monthly_summary(staged), ["month"]
    ),
    "hourly_profile": Mart(
        STAGING,
        lambda staged, _: marts.hourly_profile(staged),
        ["month_num", "hour_of_day"],
    ),
    "extreme_days": Mart("daily_summary", marts.extreme_days, ["category", "rank"]),
    "humidity_streaks": Mart(
        STAGING, lambda staged, _: streaks.longest_streaks(staged), ["rank"]
    ),
}


class BuildError(RuntimeError):
    """Raised when some marts fail. Their downstream marts are skipped, and all others are still written."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Iterable[str]):
        self.failed = dict(failed)
        self.skipped = sorted(skipped)
        super().__init__(
            f"Marts failed: {sorted(self.failed)}; skipped: {self.skipped}"
        )


class Warehouse:
    """The staging view over `readings` and the marts, stored as `catalog` tables or as Parquet in `<path>/<name>`."""

    def __init__(self, readings: DataFrame, path: str, catalog: Catalog | None = None):
        self.spark = readings.sparkSession
        self.path = path
        self.catalog = catalog
        self._models = {STAGING: staging.stage_readings(readings)}

    @classmethod
    def at(cls, readings: DataFrame, path: str, schema: str | None) -> "Warehouse":
        """Create a warehouse. If `schema` is given, marts are published to it from `<path>/published`."""
        return cls(
            readings,
            path,
            (
                Catalog(readings.sparkSession, schema, f"{path}/published")
                if schema
                else None
            ),
        )

    def model(self, name: str) -> DataFrame:
        """Return the staging view or a stored mart by name."""
        if name in self._models:
            return self._models[name]
        return (
            self.catalog.read(name)
            if self.catalog
            else self.spark.read.parquet(f"{self.path}/{name}")
        )

    def create_views(self) -> None:
        """Register staging and the stored marts as temporary views in this session."""
        for name in [STAGING, *filter(self._is_stored, MARTS)]:
            self.model(name).createOrReplaceTempView(name)

    def build(self, today: date, names: Iterable[str] = tuple(MARTS)) -> "Warehouse":
        """Register the staging view and rebuild the named marts and their ancestors. Each reads its stored parent.

        Independent marts are built concurrently, and a failure in one does not stop the others.
        A failed mart keeps its previous data.
        """
        selected = {ancestor for name in names for ancestor in _lineage(name)}
        self._models = {
            name: df for name, df in self._models.items() if name not in selected
        }
        self._models[STAGING].createOrReplaceTempView(STAGING)
        failed: dict[str, Exception] = {}

        def build_children(parent: str) -> None:
            children = [
                name for name in sorted(selected) if MARTS[name].parent == parent
            ]
            run_concurrently(
                self.spark, *(partial(build_mart, name) for name in children)
            )

        def build_mart(name: str) -> None:
            mart = MARTS[name]
            try:
                self._models[name] = self._replace(
                    name, mart.define(self.model(mart.parent), today)
                )
            except Exception as error:
                log.exception("Mart %s failed", name)
                failed[name] = error
            else:
                log.info("Stored mart %s in %s", name, self.path)
                build_children(name)

        build_children(STAGING)
        if failed:
            raise BuildError(
                failed, selected - self._models.keys() - failed.keys()
            ) from next(iter(failed.values()))
        return self

    def inventory(self) -> DataFrame:
        """Return each model's materialization type and its row, sensor and source reading counts."""
        sizes = model_sizes({name: self.model(name) for name in [STAGING, *MARTS]})
        materialized = when(col("model") == STAGING, "view").otherwise("table")
        return sizes.select(
            "model", materialized.alias("materialized"), *sizes.columns[1:]
        )

    def _is_stored(self, name: str) -> bool:
        return (
            self.catalog.has(name)
            if self.catalog
            else exists(self.spark, f"{self.path}/{name}")
        )

    def _replace(self, name: str, rows: DataFrame) -> DataFrame:
        sort_columns = ["sensor_id", *MARTS[name].order]
        if self.catalog:
            return self.catalog.publish(name, rows.orderBy(*sort_columns))
        return replace_table(rows, f"{self.path}/{name}", sort_columns)


def model_sizes(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, sensor count and `reading_total` per `model`. The total is null for `extreme_days`."""
    reading_counts = defaultdict(
        lambda: col("reading_count"), {STAGING: lit(1), "extreme_days": lit(0)}
    )
    with_totals = {
        name: df.withColumn("reading_total", reading_counts[name])
        for name, df in models.items()
    }
    sizes = table_sizes(with_totals, "model", ["reading_total"])
    return sizes.withColumn(
        "reading_total", when(col("model") != "extreme_days", col("reading_total"))
    )


def table_sizes(
    tables: Mapping[str | int, DataFrame], label: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per table, even if empty, with its label, `row_count`, `sensor_count` and `sum_columns` totals."""
    spark = next(iter(tables.values())).sparkSession
    labels = single_row_df(spark).select(explode(lit(list(tables))).alias(label))
    labelled_dfs = (
        df.select(lit(name).alias(label), "sensor_id", *sum_columns)
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, labelled_dfs)
        .unionByName(labels, allowMissingColumns=True)
        .groupBy(label)
        .agg(
            count("sensor_id").alias("row_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_columns),
        )
    )


def _lineage(name: str) -> list[str]:
    return [] if name == STAGING else [name, *_lineage(MARTS[name].parent)]
