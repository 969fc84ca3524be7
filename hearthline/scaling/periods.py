"""Join keys that turn a point-in-interval range join into an equi-join with no false positives.

Time is bucketed into periods of several lengths. A timestamp falls in one period of each length, and an interval
is tiled exactly by a few periods, so the two share one key if the interval contains the timestamp and none otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from hearthline.functions.dates import SECONDS_PER_DAY

PERIOD_KEY = ("period_length", "period")
# In seconds, from one second to 64 days; each length divides the next.
PERIOD_LENGTHS = (
    1,
    10,
    60,
    600,
    3600,
    21_600,
    *(days * SECONDS_PER_DAY for days in (1, 4, 16, 64)),
)


def explode_containing_periods(df: DataFrame, time_seconds: Column) -> DataFrame:
    """Explode to one row per period length, with the :data:`PERIOD_KEY` of the period containing ``time_seconds``."""
    exploded_df = df.withColumn("period_length", explode(lit(list(PERIOD_LENGTHS))))
    return exploded_df.withColumn("period", floor(time_seconds / col("period_length")))


def explode_covering_periods(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode to one row per period that is contained in ``[start, end)`` while its parent period is not."""
    lengths = lit(list(PERIOD_LENGTHS))
    length = col("period_length")
    parent_length = get(lengths, col("_level") + 1)
    first = ceil(start / length)
    stop = floor(end / length)
    periods_per_parent = (parent_length / length).cast("long")
    # Range of periods already covered by longer ones; empty at the top level, where the parent length is null.
    covered_from = least(ceil(start / parent_length) * periods_per_parent, stop)
    covered_until = greatest(
        floor(end / parent_length) * periods_per_parent, covered_from
    )

    def period_range(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - 1)).otherwise(array())

    return (
        df.select("*", posexplode(lengths).alias("_level", "period_length"))
        .withColumn(
            "period",
            explode(
                concat(
                    period_range(first, covered_from), period_range(covered_until, stop)
                )
            ),
        )
        .drop("_level")
    )
