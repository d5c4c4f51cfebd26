"""Keyed tables that runs keep up to date by adding only what changed.

A run writes its changed rows to a folder of its own, with overwrite, so a run repeated after a
failure leaves the same table. The newest run's row of a key counts. Every ``MERGE_EVERY`` runs the
whole table is also written out, and readers start from there; nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources import store

MERGE_EVERY = 30


class ChangeTable:
    """A table of ``schema`` (a DDL string) with one current row per ``key``, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "post_id"):
        self.spark, self.root, self.key = spark, root, key
        self.schema = f"{schema}, run BIGINT"

    def runs(self) -> list[int]:
        """Finished runs in order."""
        return store.list_epochs(self.spark, f"{self.root}/changes")

    def add(self, changes: DataFrame, run: int) -> None:
        """Write the changed rows of a run, sorted by key so that readers can skip what they don't look for."""
        stored = changes.withColumn("run", F.lit(run).cast("long")).sortWithinPartitions(self.key)
        store.write_epoch(stored, f"{self.root}/changes", run)
        if len(self.runs()) % MERGE_EVERY == 0:
            store.write_epoch(self._newest(self._rows(run + 1)), f"{self.root}/merged", run)

    def changes(self, run: int) -> DataFrame:
        """The rows that a run changed."""
        return store.read_epochs(self.spark, f"{self.root}/changes", self.schema, only=[run])

    def current(self, below: int | None = None, among: DataFrame | None = None,
                columns: list[str] | None = None) -> DataFrame:
        """The current rows, or those before run ``below``; with ``among``, only those whose keys it holds.

        With ``columns``, only the key, these columns and the run are read and shuffled."""
        rows = self._rows(below)
        if columns is not None:
            rows = rows.select(self.key, *columns, "run")
        if among is not None:
            low, high = among.agg(F.min(self.key), F.max(self.key)).first()
            rows = (rows.where(F.col(self.key).between(low, high))
                    .join(among.select(self.key).distinct(), self.key, "left_semi"))
        return self._newest(rows)

    def _rows(self, below: int | None) -> DataFrame:
        before = lambda run: below is None or run < below
        merged = [r for r in store.list_epochs(self.spark, f"{self.root}/merged") if before(r)][-1:]
        later = [r for r in self.runs() if before(r) and r > (merged or [r - 1])[0]]
        return (store.read_epochs(self.spark, f"{self.root}/merged", self.schema, only=merged)
                .unionByName(store.read_epochs(self.spark, f"{self.root}/changes", self.schema, only=later)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (self.key, "run")]
        return (rows.groupBy(self.key).agg(F.max_by(F.struct("run", *rest), "run").alias("_v"))
                .select(self.key, *[F.col(f"_v.{c}").alias(c) for c in [*rest, "run"]]))
