"""As-of joins and interval overlap counts. Both sort events to avoid a quadratic range join per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from marmita.operators.ordered import forward_fill, with_running_totals


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str, tie_break: str
) -> DataFrame:
    """Left join each row to the latest version with the same key and ``since`` at or before ``at``.

    Ties on ``since`` resolve to the highest ``tie_break``. Rows with no matching version, or with a null
    key or timestamp, get nulls. The two DataFrames must have no column names in common other than ``key``.
    """
    is_joinable = isnotnull(key) & isnotnull(at)
    version_struct = struct(*(name for name in versions.columns if name != key))
    version_events = versions.dropna(subset=[key, since]).select(
        key,
        col(since).alias(at),
        col(tie_break).alias("_tie"),
        version_struct.alias("_version"),
    )
    timeline = df.filter(is_joinable).unionByName(
        version_events, allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_row", isnull("_version"))
    filled = forward_fill(timeline, key, [at, "_is_row", "_tie"], "_version")
    joined = filled.filter("_is_row").select(*df.columns, "_version.*")
    return joined.unionByName(df.filter(~is_joinable), allowMissingColumns=True)


def count_overlaps(
    intervals: DataFrame, id_col: str, key: str, start_col: str, end_col: str
) -> DataFrame:
    """For each interval, count the overlapping intervals with the same key, using a sweep line.

    ``overlap_count`` is the number of other intervals that start before it ends and end after it
    starts. ``open_at_start`` is the number active when it starts, including itself. Intervals must
    have a unique ``id_col``, a non-null key and a start before their end.
    """
    # At equal timestamps, end events sort first so that adjacent intervals do not count as overlapping.
    # Start events come next, then the probe events, whose running totals must include all of those starts.
    end_event, start_event, probe_event = range(3)
    events = intervals.select(
        id_col,
        key,
        posexplode(array(end_col, start_col, start_col)).alias("step", "time"),
    )
    event_type = col("step")
    flagged = events.withColumns(
        {
            "starts": (event_type == start_event).cast("int"),
            "ends": (event_type == end_event).cast("int"),
        }
    )
    running_totals = with_running_totals(
        flagged, key, ["time", "step"], {"started": "starts", "ended": "ends"}
    )

    def get_total_at(target_event: int, column: str):
        return F.max(when(event_type == target_event, col(column)))

    return running_totals.groupBy(id_col, key).agg(
        F.min("time").alias(start_col),
        F.max("time").alias(end_col),
        (
            get_total_at(end_event, "started") - get_total_at(probe_event, "ended") - 1
        ).alias("overlap_count"),
        (
            get_total_at(probe_event, "started") - get_total_at(probe_event, "ended")
        ).alias("open_at_start"),
    )
