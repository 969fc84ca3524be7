"""An incrementally written Parquet table in which each batch is committed atomically and exactly once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from hearthline.scaling.joins import Dimension
from hearthline.storage.increments import CommitLog
from hearthline.storage.releases import Release

_ROWS_TABLE = "rows"
_BUCKET_COLUMN = "_bucket"
_NUM_BUCKETS = 1 << 20
# Beyond this many buckets the keys touch nearly every Parquet page, so an IN filter would not reduce the scan.
_MAX_LISTED_BUCKETS = 4096


class BatchTable:
    """A single-writer table of the batches committed at ``location``, stored in at most ``max_parts`` parts.

    Without ``combine``, the table is the union of its batches. With it, the table is keyed: ``combine`` reduces rows
    to one per key, and must give the same result regardless of how they are batched. Write cost is roughly
    proportional to batch size: when there are too many parts, the newest are compacted into one, and an older part is
    included only once the compacted part is at least as large. With ``clustered_by``, parts are sorted by a hash of
    that column so that :meth:`read_matching` can skip data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
        clustered_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.combine = combine
        self.max_parts = max_parts
        self.clustered_by = clustered_by
        self._increments = CommitLog(spark, location)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._increments.newest() is not None

    def parts(self) -> list[int]:
        """Return the versions of the commits that hold the table's rows."""
        return self._increments.require_newest().details["parts"]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read_where(lit(True))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose ``clustered_by`` value is in ``lookup_df``. Small key sets scan only matching pages."""
        keys = Dimension.measure(
            lookup_df.select(self.clustered_by).distinct(), [self.clustered_by]
        )
        buckets = [
            str(bucket)
            for bucket, in keys.frame.select(self._bucket()).take(
                _MAX_LISTED_BUCKETS + 1
            )
        ]
        bucket_filter = expr(f"{_BUCKET_COLUMN} IN ({', '.join(buckets or ['NULL'])})")
        candidates_df = (
            self._read_where(bucket_filter)
            if len(buckets) <= _MAX_LISTED_BUCKETS
            else self.read()
        )
        return keys.attach(candidates_df, "left_semi")

    def merge(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Commit a batch and return True, or return False if ``batch_id`` shows it was already committed."""
        latest = self._increments.newest()
        parts, last_batch_id = (
            (latest.details["parts"], latest.details["batch_id"])
            if latest
            else ([], -1)
        )
        if batch_id is not None and batch_id <= last_batch_id:
            return False
        retained_parts = (
            _parts_to_skip_in_compaction(parts)
            if len(parts) >= self.max_parts
            else parts
        )
        if parts_to_compact := parts[len(retained_parts) :]:
            df = df.unionByName(
                self._rows_of(latest, parts_to_compact).drop(_BUCKET_COLUMN)
            )
        df = self.combine(df) if self.combine else df
        if self.clustered_by:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket())
            df = (
                df.hint("rebalance", _BUCKET_COLUMN) if parts_to_compact else df
            ).sortWithinPartitions(_BUCKET_COLUMN)
        with self._increments.add() as (version, release):
            release.write_table(_ROWS_TABLE, df)
            release.details |= {
                "parts": [*retained_parts, version],
                "batch_id": last_batch_id if batch_id is None else batch_id,
            }
        if parts_to_compact:
            # Keep the parts that were just compacted until the next compaction, as in-flight readers may need them.
            self._increments.discard_own_except([*parts, version])
        return True

    def _read_where(self, condition: Column) -> DataFrame:
        latest = self._increments.require_newest()
        df = (
            self._rows_of(latest, latest.details["parts"])
            .filter(condition)
            .drop(_BUCKET_COLUMN)
        )
        return (
            self.combine(df)
            if self.combine and len(latest.details["parts"]) > 1
            else df
        )

    def _rows_of(self, release: Release, parts: list[int]) -> DataFrame:
        paths = [
            Release(self.spark, self._increments.path(version)).table_path(_ROWS_TABLE)
            for version in parts
        ]
        return self.spark.read.schema(release.table_schema(_ROWS_TABLE)).parquet(*paths)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.clustered_by), lit(_NUM_BUCKETS)).cast("int")


def _parts_to_skip_in_compaction(parts: list[int]) -> list[int]:
    """Return the oldest ``parts``, which compaction skips. Each part holds the batches since the previous part."""
    bounds, num_retained = [0, *parts], len(parts) - 1
    while (
        num_retained
        and bounds[num_retained] - bounds[num_retained - 1]
        <= parts[-1] + 1 - bounds[num_retained]
    ):
        num_retained -= 1
    return parts[:num_retained]
