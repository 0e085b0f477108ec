"""Sessions against reference SQL and against a plain walk over made-up requests."""

import datetime as dt
import os
import random

import pytest

from storelytics.operators.sessions import access_sessions
from storelytics.plans import account_jobs
from storelytics.plans.sql import reference_sql
from tests.compare import assert_matches_sql

DAY = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_equal_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(account_jobs.access_sessions(spark, root), reference_sql("access_sessions"), root)


def walk(requests, lifetime):
    """Sessions of (identity, ts, endpoint, error) rows, one request after another."""
    found = []
    for identity, ts, endpoint, error in sorted((r for r in requests if r[0] and r[1]), key=lambda r: r[:2]):
        if not found or found[-1][0] != identity or (ts - found[-1][1]).total_seconds() >= lifetime:
            found.append([identity, ts, ts, 0, 0, False, False, False])
        session = found[-1]
        session[2] = ts
        session[3] += 1
        session[4] += error is not None
        for i, path in enumerate(("/search", "/order", "/pay")):
            session[5 + i] |= endpoint == path and error is None
    return [tuple(s) for s in found]


def test_a_busy_identity_is_cut_anew_from_each_start(spark):
    rng = random.Random(4)
    paths = ["/search", "/order", "/pay", "/status", None]

    def request(identity, seconds):
        return identity, DAY + dt.timedelta(seconds=seconds), rng.choice(paths), rng.choice([None, None, "refused"])

    # One identity asks every few minutes for days and holds most of the log; it never pauses for an hour.
    rows = [request("busy@x.com", i * 400 + rng.randrange(300)) for i in range(1_500)]
    rows += [request(f"u{rng.randrange(60)}@x.com", rng.randrange(40) * 900) for _ in range(700)]
    # Exactly a lifetime later starts a new session; a moment earlier doesn't.
    rows += [request("edge", s) for s in (0, 3599, 3600, 7199, 7201)] + [("edge2", DAY, "/pay", None)] * 3
    rows += [(None, DAY, "/pay", None), ("no time", None, "/pay", None)]
    log = spark.createDataFrame(rows, "identity string, ts timestamp_ntz, endpoint string, error string")
    columns = ["identity", "session_start", "session_end", "requests", "denied", "searched", "ordered", "paid"]
    got = access_sessions(log).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(walk(rows, 3600))
    assert access_sessions(log.limit(0)).count() == 0
