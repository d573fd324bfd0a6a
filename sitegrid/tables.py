"""Access to the inventory tables of one folder (one Parquet dataset per table).

``tables(spark, folder)`` returns new readers at each call, so a long session sees rows that
arrive. Within one ``Tables`` derived plans are reused (``memo``); only plans are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "vendor_files",
    "vendor_rows",
    "field_aliases",
    "format_categories",
    "geocode_responses",
    "profiles",
    "profile_results",
    "market_listings",
    "flow_runs",
    "task_runs",
    "run_log_lines",
)


class Tables:
    """Lazy readers for ``<folder>/<name>.parquet`` with a per-instance plan memo."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._memo: dict[str, object] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        return self.memo(f"table:{name}", lambda: self.spark.read.parquet(self.path(name)))

    def memo(self, key: str, build: Callable[[], object]):
        """The value built for ``key`` on first use (plans and small scalars only)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.get(name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    """Readers for the tables of ``folder`` as they are now, files added since included."""
    return Tables(spark, folder.rstrip("/"))
