"""Reliable checkpoints and metrics on the checkpointed data.

Metrics are aggregated in a separate job. An ``Observation`` would avoid that job, but it makes the session
unserialisable, which would prevent the caller's MLlib models from being applied.
"""

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from hearthline.settings import get_shared_dir


class Snapshot(NamedTuple):
    """A DataFrame checkpointed to the shared directory, with its row count."""

    frame: DataFrame
    rows: int


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a :func:`checkpoint` of ``frame`` and the values of ``aggregates`` computed over it."""
    checkpointed_df = checkpoint(frame)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpointed_df, checkpointed_df.agg(*agg_exprs).collect()[0].asDict()


def snapshot(frame: DataFrame) -> Snapshot:
    """Return a :func:`checkpoint` of ``frame`` with its row count. Prune unneeded columns before calling."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, rows=count("*"))
    return Snapshot(checkpointed_df, metrics["rows"])
