"""Account jobs: sign-ups, logins, deletions and access audits.

Request logs are reduced to one row per request id first. Jobs that change
the user table write it to a new folder and return their verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.functions.ids import max_id, with_sequential_ids
from storelytics.operators import accounts, sessions
from storelytics.session import new_run_dir
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import read_table, write_tables


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return distinct_requests(read_log(spark, root, "account_requests"))


def registered_users(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """``users`` plus the accepted sign-ups with new ids in request order."""
    start = max_id(users, "user_id")
    new = with_sequential_ids(accepted, ["request_id"], "user_id", start)
    return users.unionByName(new.select(*users.columns))


def user_registration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Judge sign-ups, append accepted accounts with hashed credentials, write users."""
    users = read_table(spark, root, "users")
    verdicts, accepted = accounts.register_users(_requests(spark, root), users)
    path = out or new_run_dir(spark, "user_registration")
    write_tables({"verdicts": verdicts, "users": registered_users(users, accepted)}, path)
    return spark.read.parquet(f"{path}/verdicts.parquet").select("request_id", "email", "role", "error")


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Classify login attempts against the user table; no tokens, no credentials."""
    v = accounts.audit_logins(_requests(spark, root), read_table(spark, root, "users"))
    return v.select("request_id", "email", "error", "forename", "surname", "role")


def user_deletion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Judge deletions in request order and write the users table without them."""
    verdicts, remaining = accounts.delete_users(_requests(spark, root), read_table(spark, root, "users"))
    path = out or new_run_dir(spark, "user_deletion")
    write_tables({"verdicts": verdicts, "users": remaining}, path)
    return spark.read.parquet(f"{path}/verdicts.parquet").select("request_id", "email", "error")


def _access_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.audit_access(distinct_requests(read_log(spark, root, "access_log")))


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requests made without a token or with the wrong first role."""
    return _access_verdicts(spark, root).select("request_id", "endpoint", "identity", "error")


def access_denials_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Allowed and denied requests per endpoint and day, and the denied share."""
    return accounts.access_denials_by_endpoint(_access_verdicts(spark, root))


def access_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Requests grouped into sessions of one token lifetime, and what each session reached."""
    return sessions.access_sessions(_access_verdicts(spark, root)).select(
        "identity", "session_start", "session_end", "requests", "denied", "searched", "ordered", "paid"
    )


def failed_login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive failed logins per email."""
    v = accounts.audit_logins(_requests(spark, root), read_table(spark, root, "users"))
    return accounts.failed_login_streaks(v)


def account_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for every account request: by kind, or 'Unknown request.'."""
    reqs = _requests(spark, root)
    users = read_table(spark, root, "users")
    regs, _ = accounts.register_users(reqs, users)
    logins = accounts.audit_logins(reqs, users)
    dels, _ = accounts.delete_users(reqs, users)
    known = list(accounts.REGISTER_KINDS) + ["login", "delete"]
    other = reqs.filter(F.col("kind").isNull() | ~F.col("kind").isin(*known)).select(
        "request_id", "ts", "email", F.lit("Unknown request.").alias("error")
    )
    cols = ["request_id", "ts", "email", "error"]
    return regs.select(*cols).unionByName(logins.select(*cols)).unionByName(dels.select(*cols)).unionByName(other)
