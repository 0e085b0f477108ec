"""Registrations, logins and deletions applied to the user table, in request order.

What a request meets depends on how many accounts its email has by then. A sign-up
makes that number at least one, a deletion takes one away down to none. Both have the
form ``n -> max(n + a, b)``, and so has any sequence of them. The number before every
request therefore follows from a running sum and a running maximum, and no email's
requests are gathered or walked through one by one.

Accounts of an email are deleted oldest first. A sign-up is only accepted when there
are none, so afterwards the newest accepted one is the email's only account.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.ids import with_sequential_ids
from storelytics.functions.rules import is_empty
from storelytics.functions.sequences import in_chunks, running
from storelytics.operators.accounts import EMAIL_TAKEN, REGISTER_KINDS, rank_within, credential_of, field_error
from storelytics.session import materialize


@dataclass(frozen=True)
class AccountLogResult:
    verdicts: DataFrame
    users: DataFrame
    last_user_id: int


def apply_account_requests(requests: DataFrame, users: DataFrame, last_user_id: int) -> AccountLogResult:
    """Judge ``requests`` (one row per request id) and return the user table they leave.

    New accounts get ids after ``last_user_id`` in request order, also those that a
    later request deletes again; ``last_user_id`` of the result is the last one given.
    """
    kind = F.col("kind")
    judged = requests.select(
        "request_id", "ts", "kind", "email", "forename", "surname",
        credential_of(F.col("password")).alias("credential"),
        field_error(kind).alias("field_error"),
        F.when(~is_empty(F.col("email")), F.lower("email")).alias("key"),
    )
    met = judged.where("field_error is null and key is not null").drop("field_error")
    given = users.withColumn("key", F.lower("email")).join(met.select("key").distinct(), "key", "left_semi")
    given = materialize(rank_within(given.select("key", "user_id", "credential"), "key", "user_id", "nth"))
    replayed = _replay(met, given)

    deleted = replayed.where("kind = 'delete' and error is null").groupBy("key").agg(
        F.count(F.lit(1)).alias("deletions"), F.max("request_id").alias("last_deletion")
    )
    gone = given.join(deleted, "key").where("nth <= deletions").select("user_id")
    accepted = with_sequential_ids(
        replayed.where(kind.isin(*REGISTER_KINDS) & F.col("error").isNull()).withColumn(
            "role", F.when(kind == "register_customer", 1).otherwise(2)
        ),
        ["request_id"], "user_id", last_user_id,
    )
    # Of an email's new accounts, only one that no deletion followed is left.
    stays = accepted.join(deleted, "key", "left").where("last_deletion is null or last_deletion < request_id")
    given_ids = accepted.agg(F.max("user_id")).first()[0]
    verdicts = judged.join(replayed.select("request_id", "error"), "request_id", "left").select(
        "request_id", "ts", "kind", "email",
        F.when(F.col("field_error").isNotNull(), F.col("field_error"))
        .when(F.col("key").isNull(), F.lit("Unknown user."))
        .otherwise(F.col("error")).alias("error"),
    )
    return AccountLogResult(
        verdicts,
        users.join(gone, "user_id", "left_anti").select(users.columns).unionByName(stays.select(users.columns)),
        given_ids or last_user_id,
    )


def _replay(requests: DataFrame, given: DataFrame) -> DataFrame:
    """``requests`` with the error that the accounts of their email lead to."""
    keys, order = ["key"], ["request_id"]
    signs_up, deletes = F.col("kind").isin(*REGISTER_KINDS), F.col("kind") == "delete"
    counts = given.groupBy("key").agg(F.count(F.lit(1)).alias("at_first"))
    rows = requests.join(counts, "key", "left").select(
        "*",
        F.when(deletes, -1).otherwise(0).cast("long").alias("change"),
        F.when(signs_up, 1).otherwise(0).cast("long").alias("least"),
    ).fillna(0, ["at_first"])
    # Each step reads the one before it twice.
    rows = materialize(running(in_chunks(rows, keys, order), keys, order, {"changed": F.col("change")}, F.sum)).fillna(0, ["changed"])
    lifted = F.col("least") - F.col("changed") - F.col("change")
    rows = materialize(running(rows, keys, order, {"lifted": lifted}, F.max))
    rows = rows.withColumn("accounts", F.col("changed") + F.greatest("at_first", "lifted"))
    newest = F.when(signs_up & (F.col("accounts") == 0), F.struct("request_id", "credential"))
    rows = running(rows, keys, order, {"newest": newest}, F.max)

    # Until the first accepted sign-up, the accounts left are the last ones of those given.
    owned = given.groupBy("key", "credential").agg(F.max("nth").alias("last_owned"))
    known = F.when(F.col("newest").isNotNull(), F.col("newest.credential") == F.col("credential")).otherwise(
        F.col("last_owned") > F.col("at_first") - F.col("accounts")
    )
    error = (
        F.when(signs_up & (F.col("accounts") > 0), F.lit(EMAIL_TAKEN))
        .when(deletes & (F.col("accounts") == 0), F.lit("Unknown user."))
        .when((F.col("kind") == "login") & ~F.coalesce((F.col("accounts") > 0) & known, F.lit(False)), F.lit("Invalid credentials."))
    )
    return materialize(rows.join(owned, ["key", "credential"], "left").withColumn("error", error).select(*requests.columns, "error"))
