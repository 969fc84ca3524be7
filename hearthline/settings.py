"""Size thresholds and the shared working directory, read from the Spark session configuration.

Row and broadcast thresholds never affect results. They only select between a simple plan, which is safe
below the threshold, and a plan that distributes the same work across the cluster.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.hearthline.maxGroupRows"
HOT_KEY_ROWS = "spark.hearthline.hotKeyRows"
MAX_BROADCAST_BYTES = "spark.hearthline.maxBroadcastBytes"
MAX_RECORD_BYTES = "spark.hearthline.maxRecordBytes"
POLYGON_GRID_ROWS = "spark.hearthline.polygonGridRows"
CHECKPOINT_DIR = "spark.checkpoint.dir"

_MEBIBYTE = 1 << 20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may hold in memory to compute quantiles or connected components."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join or window key is split into chunks of about this size."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a broadcast table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * _MEBIBYTE)))


def get_max_record_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a multiline CSV record. A larger one is rejected as having an unclosed quote."""
    return int(spark.conf.get(MAX_RECORD_BYTES, str(4 * _MEBIBYTE)))


def get_polygon_grid_rows(spark: SparkSession) -> int:
    """Return the number of grid rows per polygon layer. A point is tested only against the edges in its row."""
    return int(spark.conf.get(POLYGON_GRID_ROWS, "768"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which survives executor loss.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hearthline-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
