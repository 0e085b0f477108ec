"""A plain sequential model of catalog uploads, used as a test oracle."""

from __future__ import annotations

import csv
import math
import re

PRICE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def fields(line):
    if line == "":
        return []
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))


def price(raw):
    if not PRICE.match(raw):
        return None
    v = float(raw)
    return v if math.isfinite(v) else None


def judge_line(i, f, seen, catalog_keys):
    if len(f) < 3:
        return f"Incorrect number of values on line {i}."
    p = price(f[2])
    if p is None or not p > 0:
        return f"Incorrect price on line {i}."
    if f[1] in seen or f[1].lower() in catalog_keys:
        return f"Product {f[1]} already exists."
    return None


def audit(lines, products):
    keys = {p["name"].lower() for p in products}
    out = []
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file"], []).append(ln)
    for file, rows in by_file.items():
        seen = set()
        for ln in sorted(rows, key=lambda r: r["line_no"]):
            f = fields(ln["line"])
            err = judge_line(ln["line_no"], f, seen, keys)
            if len(f) >= 3:
                seen.add(f[1])
            if err:
                out.append((file, ln["line_no"], err))
    return out


def upload(lines, products):
    keys = {p["name"].lower() for p in products}
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file"], []).append(ln)
    order = sorted(by_file, key=lambda f: (by_file[f][0]["uploaded_at"], f))
    verdicts, added = {}, []
    for file in order:
        rows = sorted(by_file[file], key=lambda r: r["line_no"])
        seen, err, new = set(), None, []
        for ln in rows:
            f = fields(ln["line"])
            err = judge_line(ln["line_no"], f, seen, keys)
            if err:
                break
            seen.add(f[1])
            new.append((f[1], price(f[2]), f[0].split("|")))
        if err:
            verdicts[file] = (file, err, 0)
        else:
            verdicts[file] = (file, None, len(rows))
            for name, _, _ in new:
                keys.add(name.lower())
            added.extend(new)
    return verdicts, added
