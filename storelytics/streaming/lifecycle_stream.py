"""The order lifecycle as a stream.

Each micro-batch is replayed like a whole log, from the state in which the batches
before it left the orders. That state is part of the stream's checkpoint, as a table
with one row per order that has an accepted request; all others are as the snapshot
says. Each batch writes its verdicts and settlements as one version, and a request id
that already has a verdict is not judged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators.lifecycle import LifecycleResult, order_start_state, parse_order_ref, replay_order_events
from storelytics.sources.store import read_table
from storelytics.streaming import common

ORDER_STATES = "order_id long, status int, held long, courier_address string, accepted long, last_request_id long"
VERDICTS = (
    "request_id long, ts timestamp_ntz, kind string, id_state string, order_id long, error string, "
    "status_after int, held_after long"
)


def replay_stream(
    spark: SparkSession, requests: DataFrame, root: str, out: str,
    parse: Callable[[DataFrame], DataFrame] = parse_order_ref,
    on_changes: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Replay the stream ``requests`` against the snapshot below ``root``, until it has caught up.

    ``out`` gets the verdicts and the checkpoint. After each micro-batch,
    ``on_changes`` is called with (order_id, before, after) of every order whose
    status it changed, and the number of the batch.
    """
    orders, escrows = read_table(spark, root, "store_orders"), read_table(spark, root, "escrows")
    checkpoint = f"{out}/checkpoint"

    def replay(batch: DataFrame, batch_id: int) -> None:
        start = order_start_state(orders, escrows)
        earlier = common.latest_before(spark, _states(checkpoint), batch_id)
        states = None if earlier is None else common.read_version(spark, _states(checkpoint), earlier)
        if states is not None:
            start = _continued(start, states)
        new = common.new_requests(spark, batch, f"{out}/batches", batch_id)
        result = replay_order_events(new, orders, escrows, parse, start)
        common.write_version_parts({"verdicts": result.verdicts, "settlements": result.settlements}, f"{out}/batches", batch_id)
        if on_changes:
            changed = result.order_states.where("first_status <> final_status")
            on_changes(changed.selectExpr("order_id", "first_status as before", "final_status as after"), batch_id)
        common.write_version(_states_after(result, states), _states(checkpoint), batch_id)

    common.run_until_caught_up(requests.writeStream.foreachBatch(replay), checkpoint)


def _states(checkpoint: str) -> str:
    return f"{checkpoint}/order_states"


def _continued(start: DataFrame, states: DataFrame) -> DataFrame:
    """``start`` with the orders in ``states`` as these say."""
    known = states.select("order_id", F.struct("status", "held", "courier_address").alias("now"))
    now = {"s0": "now.status", "h0": "now.held", "courier0": "now.courier_address"}
    joined = start.join(known, "order_id", "left")
    return joined.withColumns(
        {name: F.when(F.col("now").isNotNull(), F.col(value)).otherwise(F.col(name)) for name, value in now.items()}
    ).drop("now")


def _states_after(result: LifecycleResult, states: DataFrame | None) -> DataFrame:
    """The state of every order with an accepted request, in this batch or in those that led to ``states``."""
    accepted = result.verdicts.where("error is null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.max("request_id").alias("last_request_id")
    )
    touched = result.order_states.join(accepted, "order_id").selectExpr(
        "order_id", "final_status as status", "final_held as held", "final_courier as courier_address", "accepted", "last_request_id"
    )
    if states is None:
        return touched
    both = states.withColumn("newer", F.lit(False)).unionByName(touched.withColumn("newer", F.lit(True)))
    return both.groupBy("order_id").agg(
        F.max_by(F.struct("status", "held", "courier_address"), "newer").alias("now"),
        F.sum("accepted").alias("accepted"), F.max("last_request_id").alias("last_request_id"),
    ).select("order_id", "now.*", "accepted", "last_request_id")


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """All verdicts that a lifecycle stream has written to ``out``."""
    verdicts = common.read_all_versions(spark, f"{out}/batches", "verdicts")
    return spark.createDataFrame([], VERDICTS) if verdicts is None else verdicts


def order_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a lifecycle stream knows about each order, read from the state in its ``checkpoint``.

    order_id, status, held, courier_address, accepted (number of accepted requests) and
    last_request_id (the last of them). Orders without an accepted request are left out.
    The checkpoint isn't changed, so the stream can go on from it.
    """
    if not common.completed_versions(spark, _states(checkpoint)):
        return spark.createDataFrame([], ORDER_STATES)
    return common.read_latest(spark, _states(checkpoint))
