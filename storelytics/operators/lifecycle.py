"""The order lifecycle: pay, pick up, deliver, settle.

Per order, requests apply in request-id order against the state left by the
earlier accepted ones:

    (status 0, held 0) --pay--> (0, held T) --pick_up--> (1, T) --deliver--> (2, 0) + payout

where T is the order total truncated to whole units. A delivered order may
be paid again (held returns to T, status stays 2).

The transitions are monotone: status only moves 0 -> 1 -> 2, so an order has
at most one accepted pick-up and one accepted delivery, and held changes only
at the first accepted payment before delivery, at delivery, and at the first
accepted payment after it. Four per-order thresholds therefore describe the
whole replay:

* ``F1`` first payment that passes its own checks while held <= 0 initially,
* ``PICK`` first valid pick-up (status 0) while held != 0,
* ``D`` first valid delivery after the pick-up (or from status 1) while held != 0,
* ``F2`` first payment passing its own checks after ``D``.

Each is a ``min`` over the order's requests filtered by the earlier ones, so
the replay is four partial aggregates and joins by order id -- no request list
is gathered per order. The state before any request follows from comparing
its id with the thresholds, which yields every verdict exactly as a
sequential replay would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions import json as J
from storelytics.functions.addresses import canonical_address, is_address, same_account
from storelytics.functions.money import payout_columns, truncate_to_units
from storelytics.functions.rules import first_failure, is_empty
from storelytics.session import materialize

KINDS = ("pay", "pick_up", "deliver")

MISSING_ORDER_ID = "Missing order id."
INVALID_ORDER_ID = "Invalid order id."
UNKNOWN_REQUEST = "Unknown request."


@dataclass(frozen=True)
class LifecycleResult:
    verdicts: DataFrame
    store_orders: DataFrame
    escrows: DataFrame
    settlements: DataFrame
    order_states: DataFrame


def _order_id(present: Column, v: Column, text: Column) -> dict[str, Column]:
    """What a request's order id is, as ``id_state``, and ``order_id`` if it is a positive integer.

    States: 'absent', 'null' (JSON null), 'integer' (of any size) and 'mistyped'.
    ``text`` is how a number is written.
    """
    number = v.isNotNull() & ~J.json_type(v).isin("STRING", "BOOLEAN")
    state = (
        F.when(~present, "absent")
        .when(J.is_json_null(v), "null")
        .when(F.coalesce(number & text.rlike(r"^-?[0-9]+$"), F.lit(False)), "integer")
        .otherwise("mistyped")
    )
    return {"id_state": state, "order_id": J.positive_integer(v)}


def parse_order_ref(events: DataFrame) -> DataFrame:
    """Add ``order_id`` and ``id_state`` from ``order_ref``, the id as JSON text."""
    ref = F.col("order_ref")
    return events.withColumns(_order_id(ref.isNotNull(), J.parse(ref), F.trim(ref)))


def parse_request_body(requests: DataFrame) -> DataFrame:
    """Add ``order_id``, ``id_state`` and ``address`` from ``body``, a request as JSON text.

    A body that is no JSON object has no id and no address. An address that is no
    string counts as missing.
    """
    body = J.parse(F.col("body"))
    id_value, address = J.field(body, "$.id"), J.field(body, "$.address")
    text = F.when(J.json_type(address) == "STRING", F.try_variant_get(address, "$", "string"))
    found = _order_id(id_value.isNotNull(), id_value, F.get_json_object("body", "$.id"))
    return requests.withColumns(found | {"address": text})


def order_start_state(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Per order with an escrow: starting status, held, courier and payee data."""
    return store_orders.select("order_id", "escrow_id", "status", "total").join(
        escrows.select("escrow_id", "owner_address", "customer_address", "courier_address", "held"), "escrow_id"
    ).select(
        "order_id", "escrow_id",
        F.col("status").alias("s0"),
        F.col("total"),
        truncate_to_units(F.col("total")).alias("t_units"),
        F.col("held").alias("h0"),
        F.col("courier_address").alias("courier0"),
        "owner_address", "customer_address",
    )


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _static_flags(df: DataFrame) -> DataFrame:
    """Checks that do not depend on the replayed state."""
    kind = F.col("kind")
    payer_ok = _true(F.col("has_keys")) & _true(F.col("has_passphrase")) & _true(F.col("credentials_ok"))
    funds_ok = F.coalesce(F.col("balance") >= F.col("total"), F.lit(False))
    customer_ok = same_account(F.col("address"), F.col("customer_address"))
    return df.select(
        "*",
        ((kind == "pay") & payer_ok & funds_ok & customer_ok).alias("ok_pay"),
        ((kind == "pick_up") & ~is_empty(F.col("address")) & _true(is_address(F.col("address")))).alias("ok_pick"),
        ((kind == "deliver") & payer_ok & customer_ok).alias("ok_deliver"),
    )


def _held_phase1(rid: Column) -> Column:
    return F.when(F.col("F1").isNotNull() & (F.col("F1") < rid), F.col("t_units")).otherwise(F.col("h0"))


def replay_thresholds(candidates: DataFrame) -> DataFrame:
    """Per order touched by a valid request: F1, PICK (+ courier), D, F2, and
    the order's starting state."""
    rid = F.col("request_id")
    state_cols = [
        "order_id", "escrow_id", "s0", "total", "t_units", "h0", "courier0", "owner_address", "customer_address",
    ]
    c = candidates.select(*state_cols, "request_id", "kind", "address", "ok_pay", "ok_pick", "ok_deliver")

    f1 = (
        c.filter(F.col("ok_pay") & ~(F.col("h0") > 0))
        .groupBy("order_id")
        .agg(F.min("request_id").alias("F1"))
    )
    c1 = c.join(f1, "order_id", "left")
    pick = (
        c1.filter(F.col("ok_pick") & (F.col("s0") == 0) & (_held_phase1(rid) != 0))
        .groupBy("order_id")
        .agg(
            F.min("request_id").alias("PICK"),
            F.min_by(canonical_address(F.col("address")), F.col("request_id")).alias("pick_courier"),
        )
    )
    c2 = c1.join(pick, "order_id", "left")
    after_pick = ((F.col("s0") == 0) & F.col("PICK").isNotNull() & (rid > F.col("PICK"))) | (F.col("s0") == 1)
    d = (
        c2.filter(F.col("ok_deliver") & after_pick & (_held_phase1(rid) != 0))
        .groupBy("order_id")
        .agg(F.min("request_id").alias("D"))
    )
    c3 = c2.join(d, "order_id", "left")
    f2 = (
        c3.filter(F.col("ok_pay") & F.col("D").isNotNull() & (rid > F.col("D")))
        .groupBy("order_id")
        .agg(F.min("request_id").alias("F2"))
    )
    touched = c.select(*state_cols).dropDuplicates(["order_id"])
    return (
        touched.join(f1, "order_id", "left")
        .join(pick, "order_id", "left")
        .join(d, "order_id", "left")
        .join(f2, "order_id", "left")
    )


def _state_before(rid: Column) -> dict[str, Column]:
    delivered = F.col("D").isNotNull() & (rid > F.col("D"))
    picked = (F.col("s0") == 0) & F.col("PICK").isNotNull() & (rid > F.col("PICK"))
    status = F.when(delivered, F.lit(2)).when(picked, F.lit(1)).otherwise(F.col("s0"))
    held = F.when(
        delivered,
        F.when(F.col("F2").isNotNull() & (rid > F.col("F2")), F.col("t_units")).otherwise(F.lit(0).cast("long")),
    ).otherwise(_held_phase1(rid))
    courier = F.when(
        F.col("PICK").isNotNull() & (rid > F.col("PICK")), F.col("pick_courier")
    ).otherwise(F.col("courier0"))
    return {"status": status, "held": held, "courier": courier}


def _verdict(before: dict[str, Column]) -> Column:
    kind = F.col("kind")
    keys = ~_true(F.col("has_keys"))
    passphrase = ~_true(F.col("has_passphrase"))
    credentials = ~_true(F.col("credentials_ok"))
    not_customer = ~same_account(F.col("address"), F.col("customer_address"))
    no_order = F.col("_known").isNull()
    pay = first_failure([
        (keys, "Missing keys."),
        (passphrase, "Missing passphrase."),
        (credentials, "Invalid credentials."),
        (F.col("balance").isNull() | (F.col("balance") < F.col("total")), "Insufficient funds."),
        (before["held"] > 0, "Transfer already complete."),
        (not_customer, "Only customer can send money."),
    ])
    pick_up = first_failure([
        (before["status"].isNull() | (before["status"] != 0), INVALID_ORDER_ID),
        (is_empty(F.col("address")), "Missing address."),
        (~_true(is_address(F.col("address"))), "Invalid address."),
        (before["held"] == 0, "Transfer not complete."),
    ])
    deliver = first_failure([
        (before["status"].isNull() | (before["status"] != 1), INVALID_ORDER_ID),
        (keys, "Missing keys."),
        (passphrase, "Missing passphrase."),
        (credentials, "Invalid credentials."),
        (not_customer, "Invalid customer account."),
        (before["held"] == 0, "Transfer not complete."),
    ])
    return (
        F.when(kind.isNull() | ~kind.isin(*KINDS), F.lit(UNKNOWN_REQUEST))
        .when(F.col("id_state").isin("absent", "null"), F.lit(MISSING_ORDER_ID))
        .when(F.col("order_id").isNull() | no_order, F.lit(INVALID_ORDER_ID))
        .when(kind == "pay", pay)
        .when(kind == "pick_up", pick_up)
        .otherwise(deliver)
    )


def replay_order_events(
    events: DataFrame, store_orders: DataFrame, escrows: DataFrame, parse: Callable[[DataFrame], DataFrame] = parse_order_ref,
    start: DataFrame | None = None,
) -> LifecycleResult:
    """Judge and apply a log of pay, pick-up and delivery requests.

    ``parse`` finds their order ids: ``parse_order_ref`` or ``parse_request_body``.
    ``start`` is what the orders are like before the log, in the columns of
    ``order_start_state``; by default, what the two tables say.
    ``events`` must hold one row per request id. Requests without a valid
    order never reach the per-order steps, so they create no state and no
    hot null key.
    """
    parsed = parse(events)
    if start is None:
        # Most orders are in no request: leave them out before escrows are looked up.
        asked_for = parsed.select("order_id").where("order_id is not null")
        start = order_start_state(store_orders.join(asked_for, "order_id", "left_semi"), escrows)
    # The narrow candidate rows feed four aggregation rounds and the per-order
    # thresholds feed every output: both are materialised once (checkpoints
    # in the shared folder), so no output re-runs the rounds.
    candidates = materialize(
        _static_flags(parsed.filter(F.col("order_id").isNotNull()).join(start, "order_id")).select(
            "order_id", "escrow_id", "s0", "total", "t_units", "h0", "courier0", "owner_address", "customer_address",
            "request_id", "kind", "address", "ok_pay", "ok_pick", "ok_deliver",
        )
    )
    thresholds = materialize(replay_thresholds(candidates).withColumn("_known", F.lit(True)))

    rid = F.col("request_id")
    before = _state_before(rid)
    judged = materialize(
        parsed.join(thresholds, "order_id", "left")
        .withColumn("_status_before", before["status"])
        .withColumn("_held_before", before["held"])
        .withColumn("_courier_before", before["courier"])
        .withColumn("error", _verdict(before))
    )
    accepted = F.col("error").isNull()
    known = F.coalesce(F.col("_known"), F.lit(False))
    status_after = (
        F.when(~known, F.lit(None).cast("int"))
        .when(accepted & (F.col("kind") == "pick_up"), F.lit(1))
        .when(accepted & (F.col("kind") == "deliver"), F.lit(2))
        .otherwise(F.col("_status_before"))
    )
    held_after = (
        F.when(~known, F.lit(None).cast("long"))
        .when(accepted & (F.col("kind") == "pay"), F.col("t_units"))
        .when(accepted & (F.col("kind") == "deliver"), F.lit(0).cast("long"))
        .otherwise(F.col("_held_before"))
    )
    verdicts = judged.select(
        "request_id", "ts", "kind", "id_state", "order_id", "error",
        status_after.cast("int").alias("status_after"),
        held_after.cast("long").alias("held_after"),
    )
    pay = payout_columns(F.col("_held_before"))
    settlements = judged.filter(accepted & (F.col("kind") == "deliver")).select(
        "request_id", "ts", "order_id", "owner_address", F.col("_courier_before").alias("courier_address"),
        F.col("_held_before").alias("released"),
        pay["owner_amount"].alias("owner_amount"),
        pay["courier_amount"].alias("courier_amount"),
        pay["remainder"].alias("remainder"),
    )
    final = thresholds.select(
        "order_id", "escrow_id", F.col("s0").alias("first_status"),
        F.when(F.col("D").isNotNull(), F.lit(2)).when(F.col("PICK").isNotNull(), F.lit(1))
        .otherwise(F.col("s0")).cast("int").alias("final_status"),
        F.when(
            F.col("D").isNotNull(),
            F.when(F.col("F2").isNotNull(), F.col("t_units")).otherwise(F.lit(0).cast("long")),
        ).otherwise(F.when(F.col("F1").isNotNull(), F.col("t_units")).otherwise(F.col("h0"))).alias("final_held"),
        F.when(F.col("PICK").isNotNull(), F.col("pick_courier")).otherwise(F.col("courier0")).alias("final_courier"),
    )
    return LifecycleResult(
        verdicts,
        apply_order_states(store_orders, final),
        apply_escrow_states(escrows, final),
        settlements,
        final,
    )


def apply_order_states(store_orders: DataFrame, final: DataFrame) -> DataFrame:
    """``store_orders`` with the replayed status of touched orders."""
    joined = store_orders.join(final.select("order_id", "final_status"), "order_id", "left")
    return joined.select(
        *[
            F.coalesce("final_status", "status").alias("status") if c == "status" else F.col(c)
            for c in store_orders.columns
        ]
    )


def apply_escrow_states(escrows: DataFrame, final: DataFrame) -> DataFrame:
    """``escrows`` with the replayed held amount and courier of touched orders."""
    touched = final.select("escrow_id", "final_held", "final_courier", F.lit(True).alias("_touched")).dropDuplicates(
        ["escrow_id"]
    )
    joined = escrows.join(touched, "escrow_id", "left")
    t = F.coalesce(F.col("_touched"), F.lit(False))
    cols = []
    for c in escrows.columns:
        if c == "held":
            cols.append(F.when(t, F.col("final_held")).otherwise(F.col("held")).alias("held"))
        elif c == "courier_address":
            cols.append(F.when(t, F.col("final_courier")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
