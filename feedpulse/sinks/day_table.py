"""A table stored by day, in which a write replaces whole days at once, even by nothing.

Every write puts its rows into a folder of its own, ``data/load=<id>``, by day.
Then it adds a small file to ``commits`` that names, for every day of the table,
the folders holding it. Readers follow the last complete commit. So a reader never
sees half a write, a failed write leaves no trace, and a day whose rows have all
gone is simply no longer listed. Folders that the last commit doesn't name are no
longer needed; nothing here removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.functions import core as C
from feedpulse.sinks import partitions


class DayTable:
    """``schema`` includes the day column, by which the table is stored."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: str = "event_date"):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day

    def _last_commit(self) -> tuple[int, dict[str, list[str]]]:
        """The number to continue from, and the folders that hold each day."""
        names = sorted(partitions.list_names(self.spark, f"{self.path}/commits"), reverse=True)
        for name in names:
            text = partitions.read_text(self.spark, f"{self.path}/commits/{name}")
            if text.endswith("}\n"):  # otherwise a writer stopped, or is still writing
                return int(names[0]), json.loads(text)
        return int(names[0]) if names else 0, {}

    def _write(self, rows: DataFrame) -> dict[str, str]:
        load = f"load={uuid.uuid4().hex}"
        folder = f"{self.path}/data/{load}"
        rows.select(*self.schema.fieldNames()).write.partitionBy(self.day).parquet(folder)
        prefix = f"{self.day}="
        return {n.removeprefix(prefix): f"{load}/{n}" for n in partitions.list_names(self.spark, folder) if n.startswith(prefix)}

    def _commit(self, rows: DataFrame, keep) -> None:
        new = self._write(rows)
        while True:
            last, days = self._last_commit()
            days = {day: folders for day, folders in days.items() if keep(day)}
            for day, folder in new.items():
                days[day] = [*days.get(day, []), folder]
            if partitions.create_text(self.spark, f"{self.path}/commits/{last + 1:010d}", json.dumps(days) + "\n"):
                return

    def replace(self, rows: DataFrame, first_day=None, last_day=None) -> None:
        """Store ``rows`` as all there is from ``first_day`` to ``last_day``; without either, there is no such end."""
        within = self._within(first_day, last_day)
        self._commit(rows, lambda day: not within(day))

    def append(self, rows: DataFrame) -> None:
        self._commit(rows, lambda day: True)

    def days(self) -> list[str]:
        """The days that have rows, as ISO dates."""
        return sorted(self._last_commit()[1])

    def read(self, first_day=None, last_day=None) -> DataFrame:
        within = self._within(first_day, last_day)
        found = [folder for day, folders in self._last_commit()[1].items() if within(day) for folder in folders]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        root = f"{self.path}/data"
        files = self.spark.read.schema(self.schema).option("basePath", root).parquet(*(f"{root}/{f}" for f in found))
        return files.select(*self.schema.fieldNames())

    @staticmethod
    def _within(first_day, last_day):
        """Whether a stored day lies in the span. Rows without a day are only in the unlimited one."""
        if first_day is None and last_day is None:
            return lambda day: True
        first = C.as_date(first_day).isoformat() if first_day is not None else "0001-01-01"
        last = C.as_date(last_day).isoformat() if last_day is not None else "9999-12-31"
        return lambda day: first <= day <= last
