"""A plain model of order-request judging and pricing, used as a test oracle."""

from __future__ import annotations

import json
import re

ADDRESS = re.compile(r"^(0[xX])?[0-9a-fA-F]{40}$")
LONG_MAX = 2**63 - 1


def _int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def judge(body, prices):
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        doc = {}
    items = doc.get("requests")
    if not isinstance(items, list):
        return "Field requests is missing.", None, None
    total = 0.0
    for i, item in enumerate(items):
        if not isinstance(item, dict):
            item = {}
        if "id" not in item:
            return f"Product id is missing for request number {i}.", None, None
        if "quantity" not in item:
            return f"Product quantity is missing for request number {i}.", None, None
        pid, qty = item["id"], item["quantity"]
        if not _int(pid) or pid <= 0:
            return f"Invalid product id for request number {i}.", None, None
        if not _int(qty) or qty <= 0 or qty > LONG_MAX:
            return f"Invalid product quantity for request number {i}.", None, None
        if pid not in prices:
            return f"Invalid product for request number {i}.", None, None
        total += prices[pid] * qty
    address = doc.get("address")
    if address is None or address == "":
        return "Field address is missing.", None, None
    text = address if isinstance(address, str) else json.dumps(address)
    if not ADDRESS.match(text):
        return "Invalid address.", None, None
    return None, total, len(items)
