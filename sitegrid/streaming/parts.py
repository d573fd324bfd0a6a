"""A keyed table in parts: a change writes only the parts it touches, and readers see one version.

Rows belong to a part by the hash of their key. A version's manifest names for every part the
version that wrote it last::

    <root>/data/v=<version>/part=<n>/    the parts that a version wrote
    <root>/manifests/v=<version>/        (part, version) of the whole table

A version counts once its manifest is complete, so a job that stops halfway changes nothing,
and writing a version again replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.session import hadoop_files
from sitegrid.streaming import snapshots

PARTS = 256


class PartedTable:
    """The table at ``root``, keyed by ``key``; before its first version it equals ``initial``.

    One task writes a part, so choose ``parts`` such that a part fits one task well; it can't
    change once the table exists.
    """

    def __init__(self, root: str, key: str, initial: DataFrame, parts: int = PARTS):
        self.root, self.key, self.initial, self.parts = root.rstrip("/"), key, initial, parts
        self.spark: SparkSession = initial.sparkSession
        self._written: set[str] = set()  # by this object, as are those it may remove
        self._replaced: list[str] = []

    def part_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _path(self, part: int, version: int) -> str:
        return f"{snapshots.version_path(f'{self.root}/data', version)}/part={part}"

    def manifest(self, before: int | None = None) -> dict[int, int] | None:
        """Which version wrote each part last, or null if there is no version (below ``before``)."""
        version = snapshots.latest_version(self.spark, f"{self.root}/manifests", before)
        if version is None:
            return None
        rows = self.spark.read.parquet(snapshots.version_path(f"{self.root}/manifests", version)).collect()
        return {r["part"]: r["version"] for r in rows}  # one row a part

    def _read(self, at: dict[int, int]) -> DataFrame:
        paths = [self._path(part, version) for part, version in sorted(at.items())]
        return self.spark.read.schema(self.initial.schema).parquet(*paths) if paths else self.initial.where("false")

    def read(self) -> DataFrame:
        """The latest complete version."""
        at = self.manifest()
        return self.initial if at is None else self._read(at)

    def apply(self, version: int, changes: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write ``version``: ``merge(rows, changes)`` in place of the rows of all touched parts.

        ``merge`` may change and add rows whose key is among ``key`` of ``changes``. The first
        version writes every part. Parts that this object wrote and that neither this version nor
        the one before it needs are removed; a reader thus has until the next change but one.
        """
        at = self.manifest(before=version)
        if at is None:
            at, old = {}, self.initial
        else:
            touched = {r["part"] for r in changes.select(self.part_of(key).alias("part")).distinct().collect()}
            old = self._read({part: v for part, v in at.items() if part in touched})
        data = snapshots.version_path(f"{self.root}/data", version)
        new = merge(old, changes).select(*self.initial.columns, self.part_of(self.key).alias("part"))
        new.repartition("part").write.mode("overwrite").partitionBy("part").parquet(data)
        fs, path = hadoop_files(self.spark, data)
        names = [f.getPath().getName() for f in fs.listStatus(path(data))]
        fresh = {int(n.removeprefix("part=")): version for n in names if n.startswith("part=")}
        rows = self.spark.createDataFrame(list((at | fresh).items()), "part int, version bigint")
        snapshots.write_version(rows.coalesce(1), f"{self.root}/manifests", version)
        for gone in self._replaced:
            fs.delete(path(gone), True)
        before = [self._path(part, at[part]) for part in fresh if part in at]
        self._replaced = [p for p in before if p in self._written]
        self._written = self._written.difference(before) | {self._path(part, version) for part in fresh}
