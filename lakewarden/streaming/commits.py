"""The commit log of a streaming query that writes several tables.

A trigger is complete once the log says so. Readers ask the log first, so they
never see a trigger that was stopped midway, and a trigger that comes again
after a stop knows whether its work is done. Two slots take turns: while one is
written, the other still tells of the trigger before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class CommitLog:
    """The newest complete trigger of one query, with the ``facts`` (a DDL column list) that the next one needs."""

    def __init__(self, spark: SparkSession, folder: str, facts: str = ""):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = "trigger long, " + (f"{facts}, " if facts else "") + "slot int"

    def _write(self, rows: list[tuple], mode: str) -> None:
        (self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(self.folder))

    def last(self) -> Row | None:
        """The newest complete trigger; None before the first."""
        self._write([], "ignore")
        rows = (self.spark.read.schema(self.schema).option("ignoreMissingFiles", "true").parquet(self.folder)).collect()
        return max(rows, key=lambda r: r.trigger, default=None)

    def has(self, trigger: int) -> bool:
        last = self.last()
        return last is not None and last.trigger >= trigger

    def commit(self, trigger: int, *facts) -> None:
        """Declare a trigger complete; everything it wrote must be in place."""
        self._write([(trigger, *facts, trigger % 2)], "overwrite")

    def complete(self, trigger: str = "batch_id") -> Column:
        """Whether a row's trigger is complete. Triggers run one after another, so one number tells."""
        last = self.last()
        return F.col(trigger) <= F.lit(-1 if last is None else last.trigger)

    def visible(self, table: DataFrame, trigger: str = "batch_id") -> DataFrame:
        return table.filter(self.complete(trigger))
