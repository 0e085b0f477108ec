"""The account log applied at once: against reference SQL, and against a walk over made-up requests."""

import hashlib
import os
import random

import pytest

from storelytics.functions.ids import max_id
from storelytics.operators.account_log import apply_account_requests
from storelytics.plans.sql import reference_sql
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_equal_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    users = read_table(spark, root, "users")
    result = apply_account_requests(distinct_requests(read_log(spark, root, "account_requests")), users, max_id(users, "user_id"))
    verdicts = result.verdicts.select("request_id", "kind", "email", "error")
    assert_matches_sql(verdicts, reference_sql("account_requests_stream"), root)


def digest(password):
    return hashlib.sha256(password.encode()).hexdigest()


def test_a_busy_email_is_judged_like_the_others(spark):
    # Made-up accounts and passwords; one email makes most requests.
    rng = random.Random(8)
    emails = ["busy@shop.com"] * 12 + ["a@shop.com", "B@shop.com", "b@shop.com", "new@shop.com"]
    passwords = ["password1", "password2"]
    users = [(i, email, digest(rng.choice(passwords)), "f", "s", 1) for i, email in enumerate(["busy@shop.com", "Busy@shop.com", "b@shop.com", "x@shop.com"], 1)]
    requests = [
        (i, None, rng.choice(["register_customer", "register_courier", "login", "login", "delete"]), rng.choice(emails), rng.choice(passwords), "f", "s")
        for i in range(1, 1_200)
    ]
    schema = "request_id long, ts timestamp_ntz, kind string, email string, password string, forename string, surname string"
    table = spark.createDataFrame(users, "user_id long, email string, credential string, forename string, surname string, role int")
    result = apply_account_requests(spark.createDataFrame(requests, schema), table, 100)

    accounts, last, errors = list(users), 100, {}
    for request_id, _, kind, email, password, *_ in requests:
        mine = [a for a in accounts if a[1].lower() == email.lower()]
        if kind == "login":
            errors[request_id] = None if any(a[2] == digest(password) for a in mine) else "Invalid credentials."
        elif kind == "delete":
            errors[request_id] = None if mine else "Unknown user."
            if mine:
                accounts.remove(mine[0])
        else:
            errors[request_id] = "Email already exists." if mine else None
            if not mine:
                last += 1
                accounts.append((last, email, digest(password), "f", "s", 1 if kind == "register_customer" else 2))
    assert {r.request_id: r.error for r in result.verdicts.collect()} == errors
    assert sorted(map(tuple, result.users.collect())) == sorted(accounts)
    assert result.last_user_id == last
