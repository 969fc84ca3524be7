"""A Parquet table whose extract month partitions can be overwritten independently."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.operators.shaping import union_by_name
from hearthline.storage.increments import CommitLog
from hearthline.storage.releases import require_release

_ROWS_TABLE = "rows"


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by ``extract_month``. Each commit maps every month to the version that holds its rows."""

    spark: SparkSession
    location: str

    @property
    def _increments(self) -> CommitLog:
        return CommitLog(self.spark, self.location)

    def sources(self) -> dict[str, Any]:
        """Return the source metadata passed to :meth:`replace_months` for each stored month."""
        latest = self._increments.newest()
        return latest.details["sources"] if latest else {}

    def read(self) -> DataFrame:
        """Read the current rows of all months, aligning columns by name."""
        latest = self._increments.require_newest()
        months_by_version = defaultdict(list)
        for month, version in latest.details["held_in"].items():
            months_by_version[version].append(month)
        dfs = []
        for version, months in sorted(months_by_version.items()):
            release = require_release(self.spark, self._increments.path(version))
            dfs.append(
                release.read_table(_ROWS_TABLE).filter(
                    col("extract_month").isin(months)
                )
            )
        return union_by_name(dfs)

    def replace_months(self, df: DataFrame, sources: Mapping[str, Any]) -> None:
        """Overwrite the months in ``sources`` with ``df``. A month with no rows in ``df`` becomes empty."""
        latest = self._increments.newest()
        previous_details = latest.details if latest else {"sources": {}, "held_in": {}}
        with self._increments.add() as (version, release):
            release.write_table(_ROWS_TABLE, df, partition_by="extract_month")
            release.details["sources"] = {**previous_details["sources"], **sources}
            release.details["held_in"] = {
                **previous_details["held_in"],
                **dict.fromkeys(sources, version),
            }
