"""Account jobs against reference SQL and sequential models."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from storelytics.plans import account_jobs as jobs
from tests import account_model as model
from tests.compare import assert_same_rows, rows_of, spark_rows


def _records(root, name):
    df = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()
    recs = df.astype(object).where(pd.notna(df), None).to_dict("records")
    return list({r["request_id"]: r for r in recs}.values()) if "request_id" in df.columns else recs


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_login_matches_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = model.login(_records(root, "account_requests"), _records(root, "users"))
    got = jobs.login_audit(spark, root)
    assert_same_rows(spark_rows(got, ["request_id", "email", "error", "forename", "surname", "role"]),
                     rows_of(list(expected.values())))


@pytest.mark.parametrize("scale", SCALES)
def test_registration_matches_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = model.register(_records(root, "account_requests"), _records(root, "users"))
    got = jobs.user_registration(spark, root)
    assert_same_rows(spark_rows(got, ["request_id", "email", "role", "error"]), rows_of(list(expected.values())))


@pytest.mark.parametrize("scale", SCALES)
def test_deletion_matches_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = model.delete(_records(root, "account_requests"), _records(root, "users"))
    got = jobs.user_deletion(spark, root)
    assert_same_rows(spark_rows(got, ["request_id", "email", "error"]), rows_of(list(expected.values())))


@pytest.mark.parametrize("scale", SCALES)
def test_failed_login_streaks_match_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = model.streaks(_records(root, "account_requests"), _records(root, "users"))
    got = jobs.failed_login_streaks(spark, root)
    cols = ["email_key", "attempts", "failures", "longest_streak", "last_failure_ts"]
    assert_same_rows(spark_rows(got, cols), rows_of(list(expected.values())))


def test_registration_rules_on_made_up_rows(spark):
    from storelytics.operators.accounts import register_users
    from storelytics.schema import ACCOUNT_REQUESTS, USERS
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    # Made-up accounts and sign-ups for the test.
    users = spark.createDataFrame([(1, "owner@example.com", "x" * 64, "O", "W", 0)], USERS)
    reqs = spark.createDataFrame(
        [
            (1, t, "register_customer", "a@example.com", "password1", None, "S"),
            (2, t, "register_customer", "a@example.com", "password1", "", "S"),
            (3, t, "register_customer", "a@example.com", "password1", " ", "S"),
            (4, t, "register_courier", "A@EXAMPLE.COM", "password1", "F", "S"),
            (5, t, "register_customer", "b@example.io", "password1", "F", "S"),
            (6, t, "register_customer", "b@example.com", "pass", "F", "S"),
            (7, t, "register_customer", "Owner@Example.com", "password1", "F", "S"),
            (8, t, "register_customer", "ü@exämple.com", "password1", "F", "S"),
            (9, t, "register_customer", "c@example.com\n", "password1", "F", "S"),
        ],
        ACCOUNT_REQUESTS,
    )
    verdicts, accepted = register_users(reqs, users)
    got = {r.request_id: r.error for r in verdicts.collect()}
    assert got == {
        1: "Field forename is missing.", 2: "Field forename is missing.", 3: None,
        4: "Email already exists.", 5: "Invalid email.", 6: "Invalid password.",
        7: "Email already exists.", 8: None, 9: "Invalid email.",
    }
    creds = {r.email: r.credential for r in accepted.collect()}
    assert creds["a@example.com"] == model.sha("password1")
    assert "password" not in accepted.columns


def test_access_rules_on_made_up_rows(spark):
    import datetime as dt

    from storelytics.operators.accounts import audit_access
    from storelytics.schema import ACCESS_LOG

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, t, "/update", "o@example.com", ["owner"]),
        (2, t, "/update", None, None),
        (3, t, "/update", "c@example.com", ["customer"]),
        (4, t, "/update", "x@example.com", ["courier", "owner"]),
        (5, t, "/order", "c@example.com", []),
        (6, t, "/order", "c@example.com", ["Customer"]),
        (7, t, "/pick_up_order", "k@example.com", ["courier"]),
        (8, t, "/delete", "k@example.com", []),
        (9, t, "/delete", None, None),
        (10, t, "/login", None, None),
        (11, t, "/Update", "o@example.com", ["owner"]),
        (12, t, "/status", "c@example.com", [None, "customer"]),
    ]
    got = {r.request_id: r.error for r in audit_access(spark.createDataFrame(rows, ACCESS_LOG)).collect()}
    denied = "Missing Authorization Header"
    assert got == {
        1: None, 2: denied, 3: denied, 4: denied, 5: denied, 6: denied, 7: None, 8: None,
        9: denied, 10: None, 11: "Unknown endpoint.", 12: denied,
    }


def test_login_rules_on_made_up_rows(spark):
    import datetime as dt

    from storelytics.operators.accounts import audit_logins
    from storelytics.schema import ACCOUNT_REQUESTS, USERS

    t = dt.datetime(2026, 1, 1)
    # Made-up accounts and passwords for the test.
    users = spark.createDataFrame(
        [(1, "owner@example.com", model.sha("ownerpass"), "Olga", "Owner", 0),
         (2, "Cust@Example.com", model.sha("custpass1"), "Carl", "Cust", 1),
         (3, "kur@example.com", model.sha("kurpass11"), "Kim", "Kur", 2)],
        USERS,
    )
    reqs = spark.createDataFrame(
        [(1, t, "login", "owner@example.com", "ownerpass", None, None),
         (2, t, "login", "cust@EXAMPLE.com", "custpass1", None, None),
         (3, t, "login", "kur@example.com", "wrong", None, None),
         (4, t, "login", "", "x", None, None),
         (5, t, "login", "kur@example.com", "", None, None),
         (6, t, "login", "kur@example.io", "kurpass11", None, None),
         (7, t, "login", "kur@example.com", "kurpass11", None, None),
         (8, t, "register_customer", "kur@example.com", "kurpass11", "K", "K")],
        ACCOUNT_REQUESTS,
    )
    got = {r.request_id: (r.error, r.forename, r.role) for r in audit_logins(reqs, users).collect()}
    assert got == {
        1: (None, "Olga", "owner"),
        2: (None, "Carl", "customer"),
        3: ("Invalid credentials.", None, None),
        4: ("Field email is missing.", None, None),
        5: ("Field password is missing.", None, None),
        6: ("Invalid email.", None, None),
        7: (None, "Kim", "courier"),
    }
    assert "credential" not in audit_logins(reqs, users).columns


def test_deletion_rules_on_made_up_rows(spark):
    import datetime as dt

    from storelytics.operators.accounts import delete_users
    from storelytics.schema import ACCOUNT_REQUESTS, USERS

    t = dt.datetime(2026, 1, 1)
    # Made-up accounts; two share an email ignoring case.
    users = spark.createDataFrame(
        [(5, "A@example.com", "x", "A", "A", 1), (3, "a@example.com", "y", "B", "B", 1),
         (9, "c@example.com", "z", "C", "C", 2)],
        USERS,
    )
    reqs = spark.createDataFrame(
        [(1, t, "delete", "a@EXAMPLE.com", None, None, None),
         (2, t, "delete", "a@example.com", None, None, None),
         (3, t, "delete", "A@example.com", None, None, None),
         (4, t, "delete", "nobody@example.com", None, None, None),
         (5, t, "delete", None, None, None, None),
         (6, t, "login", "c@example.com", "pw", None, None)],
        ACCOUNT_REQUESTS,
    )
    verdicts, remaining = delete_users(reqs, users)
    got = {r.request_id: r.error for r in verdicts.collect()}
    assert got == {1: None, 2: None, 3: "Unknown user.", 4: "Unknown user.", 5: "Unknown user."}
    assert sorted(r.user_id for r in remaining.collect()) == [9]
