"""Keyed tables updated part by part, safe to rerun, to restart and to feed late.

The parts (for example scrapes) that are new or have changed are merged together
onto the newest version, whichever they are, and written as a complete new
version in a write-once step folder (see :mod:`quartier.sources.folders`). A log beside the
table keeps a fingerprint of what was applied: a part that has not changed is
skipped, and one with new rows is merged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier.sources.folders import step_paths, write_step


def fingerprints(rows: DataFrame, part: str) -> dict[int, str]:
    """For each part, ascending, a text that changes with any of its rows."""
    row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    found = rows.groupBy(part).agg(F.concat_ws(":", F.count("*"), F.sum(row)).alias("print")).orderBy(part).collect()
    return {r[part]: r["print"] for r in found}


def upserted(current: DataFrame | None, rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest by ``order`` among both tables."""
    merged = rows if current is None else current.unionByName(rows)
    w = Window.partitionBy(key).orderBy(*(F.col(c).desc() for c in order))
    return merged.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        return sorted(step_paths(self.spark, self.path))

    def current(self) -> DataFrame | None:
        paths = step_paths(self.spark, self.path)
        return self.spark.read.parquet(paths[max(paths)]) if paths else None

    def applied(self) -> dict[int, str]:
        """Fingerprint of each part as it was last applied."""
        paths = step_paths(self.spark, f"{self.path}/applied")
        return {r["part"]: r["print"] for r in self.spark.read.parquet(paths[max(paths)]).collect()} if paths else {}

    def apply(self, part: int, fingerprint: str, merge: Callable[[DataFrame | None], DataFrame]) -> bool:
        """Write the next version, ``merge(current)``, unless this part was applied as it is."""
        return bool(self.apply_changed({part: fingerprint}, lambda now, _: merge(now)))

    def apply_changed(self, found: dict[int, str], merge: Callable[[DataFrame | None, list[int]], DataFrame]) -> list[int]:
        """Write one new version with all parts of ``found`` that are not applied as they are, and return those parts.

        A stop between the table and its log only means that these parts are merged once more.
        """
        done = self.applied()
        changed = [part for part, fingerprint in found.items() if done.get(part) != fingerprint]
        if changed:
            step = max(self.versions(), default=0) + 1
            write_step(merge(self.current(), changed), self.path, step)
            log = self.spark.createDataFrame(sorted((done | found).items()), "part long, print string")
            write_step(log.coalesce(1), f"{self.path}/applied", step)
        return changed
