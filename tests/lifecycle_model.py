"""A plain sequential replay of the order lifecycle, used as a test oracle."""

from __future__ import annotations

import json
import math
import re

ADDRESS = re.compile(r"^(0[xX])?[0-9a-fA-F]{40}$")


def _nan_to_none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def parse_ref(ref):
    """(missing, order_id) from the order reference text."""
    if ref is None:
        return True, None
    try:
        value = json.loads(ref)
    except ValueError:
        return False, None
    if value is None:
        return True, None
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        return False, None
    return False, value


def digits(a):
    if a is None or not ADDRESS.match(a):
        return None
    return a[-40:].lower()


def floor_div(a, b):
    return a // b


def replay(events, orders, escrows):
    """events: dicts with request_id, kind, order_ref, address, balance, has_keys,
    has_passphrase, credentials_ok; orders: order_id -> dict(total, status,
    escrow_id); escrows: escrow_id -> dict(held, courier_address,
    customer_address, owner_address). Returns (verdicts by request_id,
    settlements by request_id, final state by order_id)."""
    state = {}
    for oid, o in orders.items():
        e = escrows.get(o["escrow_id"])
        if e is None:
            continue
        state[oid] = {
            "status": o["status"], "held": e["held"], "courier": e["courier_address"],
            "total": o["total"], "customer": e["customer_address"], "owner": e["owner_address"],
        }
    verdicts, settlements = {}, {}
    for ev in sorted(events, key=lambda e: e["request_id"]):
        rid, kind = ev["request_id"], ev["kind"]
        missing, oid = parse_ref(ev["order_ref"])
        st = state.get(oid) if oid is not None else None
        err = None
        keys = ev["has_keys"] is True
        pas = ev["has_passphrase"] is True
        cred = ev["credentials_ok"] is True
        addr = ev["address"]
        bal = _nan_to_none(ev["balance"])
        if kind not in ("pay", "pick_up", "deliver"):
            err = "Unknown request."
        elif missing:
            err = "Missing order id."
        elif st is None:
            err = "Invalid order id."
        elif kind == "pay":
            same = digits(addr) is not None and digits(addr) == digits(st["customer"])
            if not keys:
                err = "Missing keys."
            elif not pas:
                err = "Missing passphrase."
            elif not cred:
                err = "Invalid credentials."
            elif bal is None or bal < st["total"]:
                err = "Insufficient funds."
            elif st["held"] > 0:
                err = "Transfer already complete."
            elif not same:
                err = "Only customer can send money."
            else:
                st["held"] = int(st["total"])
        elif kind == "pick_up":
            if st["status"] != 0:
                err = "Invalid order id."
            elif addr is None or addr == "":
                err = "Missing address."
            elif not ADDRESS.match(addr):
                err = "Invalid address."
            elif st["held"] == 0:
                err = "Transfer not complete."
            else:
                st["status"] = 1
                st["courier"] = "0x" + addr[-40:].lower()
        else:
            same = digits(addr) is not None and digits(addr) == digits(st["customer"])
            if st["status"] != 1:
                err = "Invalid order id."
            elif not keys:
                err = "Missing keys."
            elif not pas:
                err = "Missing passphrase."
            elif not cred:
                err = "Invalid credentials."
            elif not same:
                err = "Invalid customer account."
            elif st["held"] == 0:
                err = "Transfer not complete."
            else:
                held = st["held"]
                owner, courier = floor_div(held * 80, 100), floor_div(held * 20, 100)
                settlements[rid] = (oid, st["owner"], st["courier"], held, owner, courier, held - owner - courier)
                st["status"] = 2
                st["held"] = 0
        verdicts[rid] = (rid, kind, oid, err, st["status"] if st else None, st["held"] if st else None)
    return verdicts, settlements, state
