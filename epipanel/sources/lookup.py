"""Tables laid out for lookups by entity, by date, or by both.

Rows are stored twice, each time in folders and sorted: once by a hash of the entity,
then entity and date, once by month, then date and entity. Spark skips the other folders, and
within a file Parquet's own statistics skip the row groups and pages that cannot match.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.sources.store import TableStore

# Folders of the layout by entity. Stored rows are found by it, so a new value needs a new layout.
ENTITY_FOLDERS = 64


def _entity_folder(entity: Column) -> Column:
    return F.pmod(F.xxhash64(entity), F.lit(ENTITY_FOLDERS)).cast("int")


def _month(date: Column) -> Column:
    return F.year(date) * 100 + F.month(date)


@dataclass(frozen=True)
class LookupTable:
    """A stored table whose rows are looked up by the columns ``entity`` and ``date``."""

    store: TableStore
    name: str
    entity: str
    date: str = "date"

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows``, all of them and with all columns, in place of earlier ones; both layouts change together.

        Rows are spread over tasks by ranges of their sort order. Their position in the input breaks
        ties, so that neither a common entity nor many copies of a row end up in one task.
        """
        placed = rows.withColumn("_position", F.monotonically_increasing_id())
        layouts = {
            f"{self.name}_by_entity": ("entity_folder", _entity_folder(F.col(self.entity)), [self.entity, self.date]),
            f"{self.name}_by_date": ("month", _month(F.col(self.date)), [self.date, self.entity]),
        }
        staged = {}
        for name, (folder, value, order) in layouts.items():
            ranged = placed.withColumn(folder, value).repartitionByRange(folder, *order, "_position")
            staged[name] = self.store.stage(name, ranged.sortWithinPartitions(folder, *order).drop("_position"), folder)
        self.store.commit_all(staged)

    def rows(self) -> DataFrame:
        """All stored rows."""
        return self.store.read(f"{self.name}_by_entity").drop("entity_folder")

    def find(self, entity: str | None = None, date: dt.date | None = None) -> DataFrame:
        """Rows of one entity (matched exactly), of one date, or of both; none if nothing matches."""
        if entity is None and date is None:
            raise ValueError("a lookup needs an entity, a date or both")
        on_date = F.col(self.date) == F.lit(date)
        if entity is None:
            return self.store.read(f"{self.name}_by_date").filter((F.col("month") == _month(F.lit(date))) & on_date).drop("month")
        found = self.store.read(f"{self.name}_by_entity").filter(
            (F.col("entity_folder") == _entity_folder(F.lit(entity))) & (F.col(self.entity) == F.lit(entity))
        )
        return (found if date is None else found.filter(on_date)).drop("entity_folder")
