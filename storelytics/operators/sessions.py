"""Sessions of a fixed lifetime, which starts with the session's first request.

Unlike sessions that end at a gap, these depend on each other: where one starts is
known only once the one before it is. The steps below need no window or list per
identity, so one that makes a third of all requests is spread over many tasks.

1. Requests of one identity at one moment are counted together. All moments are
   numbered in order of identity and time.
2. Each moment points at the first one that can't share its session: the identity's
   first moment a lifetime or more later, or else the next identity's first moment.
   Sorting the moments together with the ends of their lifetimes gives its number,
   as a difference of two positions.
3. A moment whose neighbour before it points at it starts a session in any case.
   The other starts are reached from these by following the pointers, in jumps that
   double in length.
4. Sorting the moments together with the starts numbers the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.ids import with_sequential_ids
from storelytics.functions.sequences import with_position
from storelytics.session import materialize


def access_sessions(verdicts: DataFrame, lifetime_seconds: int = 3600) -> DataFrame:
    """One row per identity and session: its first and last request, and what it reached.

    ``verdicts`` has a row per judged request: identity, ts, endpoint, error. Requests
    without an identity or a time belong to no session. ``searched``, ``ordered`` and
    ``paid`` say whether a request to that endpoint was allowed.
    """

    def reached(endpoint: str):
        return F.max((F.col("endpoint") == endpoint) & F.col("error").isNull())

    moments = with_position(
        verdicts.where("identity is not null and ts is not null")
        .groupBy("identity", "ts")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("error").alias("denied"),
            reached("/search").alias("searched"),
            reached("/order").alias("ordered"),
            reached("/pay").alias("paid"),
        ),
        ["identity"], ["ts"],
    )
    starts = session_starts(_first_after(moments, lifetime_seconds))
    both = moments.withColumn("start", F.lit(False)).unionByName(
        starts.withColumn("start", F.lit(True)), allowMissingColumns=True
    )
    # A moment comes after as many starts as its position here exceeds its own number.
    placed = with_sequential_ids(both, ["_pos", F.desc("start")], "place", 0).where(~F.col("start"))
    return (
        placed.groupBy("identity", (F.col("place") - F.col("_pos")).alias("session"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("denied").alias("denied"),
            *[F.coalesce(F.max(flag), F.lit(False)).alias(flag) for flag in ("searched", "ordered", "paid")],
        )
        .drop("session")
    )


def _first_after(moments: DataFrame, lifetime_seconds: int) -> DataFrame:
    """(pos, next): the number of the first moment that can't share a session with moment ``pos``."""
    ends = moments.select(
        "identity", (F.col("ts") + F.make_dt_interval(secs=F.lit(lifetime_seconds))).alias("at"), "_pos"
    )
    both = ends.unionByName(moments.select("identity", F.col("ts").alias("at"), F.lit(None).cast("long").alias("_pos")))
    # An end comes before a moment at the same time. Ends are in the order of their moments.
    placed = with_sequential_ids(both, ["identity", "at", F.col("_pos").isNull()], "place", 0)
    return placed.where("_pos is not null").select(F.col("_pos").alias("pos"), (F.col("place") - F.col("_pos") + 1).alias("next"))


def session_starts(pointers: DataFrame) -> DataFrame:
    """The moments (``_pos``) that start a session, given what each points at."""
    pointers = materialize(pointers)
    sure = pointers.where("next = pos + 1").select(F.col("next").alias("_pos")).unionByName(
        pointers.where("pos = 1").select(F.col("pos").alias("_pos"))
    )
    jumps = materialize(
        pointers.join(sure.withColumnRenamed("_pos", "next"), "next", "left_anti")
        # The last moments point behind the end.
        .join(pointers.select(F.col("pos").alias("next")), "next", "left_semi")
        .select("pos", "next")
    )
    found = materialize(sure.distinct())
    while not jumps.isEmpty():
        further = found.join(jumps, F.col("_pos") == F.col("pos")).select(F.col("next").alias("_pos"))
        found = materialize(found.unionByName(further).distinct())
        jumps = materialize(
            jumps.alias("a").join(jumps.alias("b"), F.col("a.next") == F.col("b.pos")).select("a.pos", "b.next")
        )
    return found
