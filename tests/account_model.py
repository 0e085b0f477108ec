"""Plain sequential models of the account rules, used as test oracles."""

from __future__ import annotations

import hashlib

import regex

EMAIL = regex.compile(r"[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}")


def empty(v):
    return v is None or v == ""


def sha(p):
    return hashlib.sha256(p.encode("utf-8")).hexdigest()


def register(requests, users):
    taken = {u["email"].lower() for u in users}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["kind"] not in ("register_customer", "register_courier"):
            continue
        err = None
        for f in ("forename", "surname", "email", "password"):
            if empty(r[f]):
                err = f"Field {f} is missing."
                break
        if err is None and not EMAIL.fullmatch(r["email"]):
            err = "Invalid email."
        if err is None and len(r["password"]) < 8:
            err = "Invalid password."
        if err is None and r["email"].lower() in taken:
            err = "Email already exists."
        if err is None:
            taken.add(r["email"].lower())
        out[r["request_id"]] = (r["request_id"], r["email"], 1 if r["kind"] == "register_customer" else 2, err)
    return out


def login(requests, users):
    by_key = {}
    for u in sorted(users, key=lambda u: u["user_id"]):
        by_key.setdefault((u["email"].lower(), u["credential"]), u)
    out = {}
    for r in requests:
        if r["kind"] != "login":
            continue
        err, user = None, None
        if empty(r["email"]):
            err = "Field email is missing."
        elif empty(r["password"]):
            err = "Field password is missing."
        elif not EMAIL.fullmatch(r["email"]):
            err = "Invalid email."
        else:
            user = by_key.get((r["email"].lower(), sha(r["password"])))
            if user is None:
                err = "Invalid credentials."
        role = None
        if user is not None:
            role = {0: "owner", 1: "customer"}.get(user["role"], "courier")
        out[r["request_id"]] = (
            r["request_id"], r["email"], err,
            user["forename"] if user else None, user["surname"] if user else None, role,
        )
    return out


def delete(requests, users):
    counts = {}
    for u in users:
        counts[u["email"].lower()] = counts.get(u["email"].lower(), 0) + 1
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["kind"] != "delete":
            continue
        k = r["email"].lower() if r["email"] is not None else None
        if k is not None and counts.get(k, 0) > 0:
            counts[k] -= 1
            err = None
        else:
            err = "Unknown user."
        out[r["request_id"]] = (r["request_id"], r["email"], err)
    return out


def streaks(requests, users):
    verdicts = login(requests, users)
    per = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["kind"] != "login" or empty(r["email"]):
            continue
        per.setdefault(r["email"].lower(), []).append((verdicts[r["request_id"]][2] is not None, r["ts"]))
    out = {}
    for k, seq in per.items():
        fails = [s for s in seq if s[0]]
        if not fails:
            continue
        best = run = 0
        for failed, _ in seq:
            run = run + 1 if failed else 0
            best = max(best, run)
        out[k] = (k, len(seq), len(fails), best, fails[-1][1])
    return out


def evolving(requests, users):
    """Account requests applied in request order against a changing user table."""
    accounts = {}
    for u in users:
        accounts.setdefault(u["email"].lower(), []).append(u)
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        kind, email = r["kind"], r["email"]
        key = email.lower() if not empty(email) else None
        err = None
        if kind in ("register_customer", "register_courier"):
            for f in ("forename", "surname", "email", "password"):
                if empty(r[f]):
                    err = f"Field {f} is missing."
                    break
            if err is None and not EMAIL.fullmatch(email):
                err = "Invalid email."
            if err is None and len(r["password"]) < 8:
                err = "Invalid password."
            if err is None and accounts.get(key):
                err = "Email already exists."
            if err is None:
                accounts.setdefault(key, []).append({"user_id": 10**12 + r["request_id"], "credential": sha(r["password"])})
        elif kind == "login":
            if empty(email):
                err = "Field email is missing."
            elif empty(r["password"]):
                err = "Field password is missing."
            elif not EMAIL.fullmatch(email):
                err = "Invalid email."
            elif not any(a["credential"] == sha(r["password"]) for a in accounts.get(key, [])):
                err = "Invalid credentials."
        elif kind == "delete":
            if email is None or not accounts.get(key):
                err = "Unknown user."
            else:
                accounts[key].sort(key=lambda a: a["user_id"])
                accounts[key].pop(0)
        else:
            err = "Unknown request."
        out[r["request_id"]] = (r["request_id"], kind, email, err)
    return out
