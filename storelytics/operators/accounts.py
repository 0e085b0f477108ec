"""Account listings and key collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.rules import first_failure, is_empty
from storelytics.functions.sequences import with_position
from storelytics.functions.text import is_valid_email, name_key


def role_label(role: Column) -> Column:
    return F.when(role == 0, "owner").when(role == 1, "customer").when(role.isNotNull(), "courier")


def user_directory(users: DataFrame) -> DataFrame:
    """Every account with its role label; credentials never selected."""
    return users.select("user_id", "email", "forename", "surname", role_label(F.col("role")).alias("role"))


def _collisions(df: DataFrame, id_col: str, value_col: str, key: Column, key_name: str) -> DataFrame:
    keyed = df.select(id_col, value_col, key.alias(key_name))
    sizes = keyed.groupBy(key_name).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return keyed.join(sizes, key_name).select(id_col, value_col, key_name, "group_size")


def email_collisions(users: DataFrame) -> DataFrame:
    """Accounts whose emails are equal ignoring case."""
    return _collisions(users, "user_id", "email", F.lower("email"), "email_key")


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Products whose names clash ignoring case, accents and outer white space."""
    return _collisions(products, "product_id", "name", name_key(F.col("name")), "name_key")


# Account requests.

REGISTER_KINDS = {"register_customer": 1, "register_courier": 2}
EMAIL_TAKEN = "Email already exists."


def credential_of(password: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 password."""
    return F.sha2(password, 256)


def _missing(field: str) -> tuple[Column, str]:
    return is_empty(F.col(field)), f"Field {field} is missing."


def field_error(kind: Column) -> Column:
    """What is wrong with an account request whatever accounts there are; null if nothing."""
    login = [_missing("email"), _missing("password"), (~is_valid_email(F.col("email")), "Invalid email.")]
    names = [_missing("forename"), _missing("surname")]
    return (
        F.when(kind.isin(*REGISTER_KINDS), first_failure([*names, *login, (F.length("password") < 8, "Invalid password.")]))
        .when(kind == "login", first_failure(login))
        .when(kind == "delete", F.when(F.col("email").isNull(), F.lit("Unknown user.")))
        .otherwise(F.lit("Unknown request."))
    )


def register_users(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge sign-ups in request-id order; return (verdicts, accepted new users).

    The first request passing the field checks for an email (ignoring case)
    not yet taken is accepted; later ones for that email are refused. That
    is a ``min`` per email key -- a partial aggregate -- and an anti-join to
    the existing emails.
    """
    kinds = list(REGISTER_KINDS)
    regs = requests.filter(F.col("kind").isin(*kinds)).select(
        "request_id", "ts", "kind", "email", "password", "forename", "surname",
        F.when(F.col("kind") == "register_customer", F.lit(1)).otherwise(F.lit(2)).alias("role"),
    )
    static = first_failure([
        _missing("forename"), _missing("surname"), _missing("email"), _missing("password"),
        (~is_valid_email(F.col("email")), "Invalid email."),
        (F.length("password") < 8, "Invalid password."),
    ])
    checked = regs.withColumn("_static", static).withColumn("_key", F.lower("email"))
    taken = users.select(F.lower("email").alias("_key")).distinct().withColumn("_taken", F.lit(True))
    firsts = (
        checked.filter(F.col("_static").isNull())
        .join(taken, "_key", "left_anti")
        .groupBy("_key")
        .agg(F.min("request_id").alias("_first"))
    )
    judged = checked.join(firsts, "_key", "left").withColumn(
        "error",
        F.coalesce(
            F.col("_static"),
            F.when(F.col("_first").isNull() | (F.col("_first") != F.col("request_id")), F.lit(EMAIL_TAKEN)),
        ),
    )
    verdicts = judged.select("request_id", "ts", "kind", "email", F.col("role").cast("int").alias("role"), "error")
    accepted = judged.filter(F.col("error").isNull()).select(
        "request_id", "email", credential_of(F.col("password")).alias("credential"), "forename", "surname",
        F.col("role").cast("int").alias("role"),
    )
    return verdicts, accepted


def audit_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Classify login attempts; name the user and role of successful ones.

    The match is an equi-join on (lower-cased email, credential), so no
    password leaves this function and no credential is selected.
    """
    logins = requests.filter(F.col("kind") == "login").select("request_id", "ts", "email", "password")
    static = first_failure([
        _missing("email"), _missing("password"), (~is_valid_email(F.col("email")), "Invalid email."),
    ])
    attempts = logins.select(
        "request_id", "ts", "email", static.alias("_static"),
        F.lower("email").alias("_key"), credential_of(F.col("password")).alias("_cred"),
    )
    accounts = users.select(
        F.lower("email").alias("_key"), F.col("credential").alias("_cred"), "user_id", "forename", "surname", "role"
    )
    # One account per (email, credential) pair: the smallest user id.
    accounts = accounts.groupBy("_key", "_cred").agg(
        F.min_by(F.struct("forename", "surname", "role"), F.col("user_id")).alias("_user")
    )
    joined = attempts.join(accounts, ["_key", "_cred"], "left")
    error = F.coalesce(F.col("_static"), F.when(F.col("_user").isNull(), F.lit("Invalid credentials.")))
    ok = error.isNull()
    return joined.select(
        "request_id", "ts", "email", error.alias("error"),
        F.when(ok, F.col("_user.forename")).alias("forename"),
        F.when(ok, F.col("_user.surname")).alias("surname"),
        F.when(ok, role_label(F.col("_user.role"))).alias("role"),
    )


def delete_users(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge deletions in request-id order; return (verdicts, remaining users).

    Each accepted deletion removes one account with that email (ignoring
    case), lowest user id first, so the first n requests for an email are
    accepted where n is the number of its accounts. A request's rank within
    its email comes from a dense global position minus the email's first
    position -- no per-email window.
    """
    dels = requests.filter(F.col("kind") == "delete").select(
        "request_id", "ts", "email", F.lower("email").alias("_key")
    )
    counts = users.groupBy(F.lower("email").alias("_key")).agg(F.count(F.lit(1)).alias("_accounts"))
    ranked = rank_within(dels.filter(F.col("_key").isNotNull()), "_key", "request_id", "_rank")
    judged = ranked.join(counts, "_key", "left").withColumn(
        "error",
        F.when(F.coalesce(F.col("_rank") <= F.col("_accounts"), F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit("Unknown user.")),
    )
    no_key = dels.filter(F.col("_key").isNull()).withColumn("error", F.lit("Unknown user."))
    verdicts = judged.select("request_id", "ts", "email", "error").unionByName(
        no_key.select("request_id", "ts", "email", "error")
    )
    removed = judged.filter(F.col("error").isNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("_removed"))
    account_rank = rank_within(users.withColumn("_key", F.lower("email")), "_key", "user_id", "_urank")
    remaining = (
        account_rank.join(removed, "_key", "left")
        .filter(F.col("_removed").isNull() | (F.col("_urank") > F.col("_removed")))
        .select(*users.columns)
    )
    return verdicts, remaining


def rank_within(df: DataFrame, key: str, order: str, rank_col: str) -> DataFrame:
    """1-based rank of each row within its key by ``order`` (unique per key)."""
    positioned = with_position(df, [key], [order], "_p")
    firsts = positioned.groupBy(key).agg(F.min("_p").alias("_p0"))
    return positioned.join(firsts, key).withColumn(rank_col, F.col("_p") - F.col("_p0") + 1).drop("_p", "_p0")


# Endpoint policy: the role an endpoint requires; "token" means any token,
# "none" means no token is needed.
ENDPOINT_POLICY = {
    "/update": "owner",
    "/product_statistics": "owner",
    "/category_statistics": "owner",
    "/search": "customer",
    "/order": "customer",
    "/status": "customer",
    "/delivered": "customer",
    "/pay": "customer",
    "/orders_to_deliver": "courier",
    "/pick_up_order": "courier",
    "/delete": "token",
    "/database": "none",
    "/database1": "none",
    "/index": "none",
    "/register_customer": "none",
    "/register_courier": "none",
    "/login": "none",
}
ACCESS_DENIED = "Missing Authorization Header"
UNKNOWN_ENDPOINT = "Unknown endpoint."


def audit_access(access_log: DataFrame, policy: dict[str, str] = ENDPOINT_POLICY) -> DataFrame:
    """Flag requests without a token or whose first role is not the endpoint's.

    The policy is a literal map evaluated inside the generated code, so the
    audit is a single narrow projection with no join.
    """
    lookup = F.create_map(*[F.lit(x) for kv in policy.items() for x in kv])
    need = F.element_at(lookup, F.col("endpoint"))
    first_role = F.try_element_at(F.col("roles"), F.lit(1))
    error = (
        F.when(need.isNull(), F.lit(UNKNOWN_ENDPOINT))
        .when(need == "none", F.lit(None).cast("string"))
        .when(F.col("roles").isNull(), F.lit(ACCESS_DENIED))
        .when(need == "token", F.lit(None).cast("string"))
        .when(first_role.isNull() | (first_role != need), F.lit(ACCESS_DENIED))
    )
    return access_log.select("request_id", "ts", "endpoint", "identity", error.alias("error"))


def access_denials_by_endpoint(verdicts: DataFrame) -> DataFrame:
    """Allowed and denied requests per endpoint and day, and the denied share."""
    return (
        verdicts.groupBy("endpoint", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("allowed"),
            F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("denied"),
        )
        .withColumn("denied_share", F.col("denied") / (F.col("allowed") + F.col("denied")))
    )


def failed_login_streaks(login_verdicts: DataFrame) -> DataFrame:
    """Per email (ignoring case): attempts, failures, longest run of
    consecutive failures and the time of the last failure.

    Runs come from two dense positions in (email, request id) order, one over
    all attempts and one over failures only: within a run both advance
    together, so their difference names the run.
    """
    attempts = login_verdicts.filter(~is_empty(F.col("email"))).select(
        F.lower("email").alias("email_key"), "request_id", "ts", F.col("error").isNotNull().alias("failed")
    )
    positioned = with_position(attempts, ["email_key"], ["request_id"], "_pos")
    failures = with_position(
        positioned.filter(F.col("failed")), ["email_key"], ["request_id"], "_fpos"
    )
    runs = failures.groupBy("email_key", (F.col("_pos") - F.col("_fpos")).alias("_run")).agg(
        F.count(F.lit(1)).alias("_len")
    )
    longest = runs.groupBy("email_key").agg(F.max("_len").alias("longest_streak"))
    summary = attempts.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("failures"),
        F.max_by(F.when(F.col("failed"), F.col("ts")), F.when(F.col("failed"), F.col("request_id"))).alias(
            "last_failure_ts"
        ),
    )
    return summary.filter(F.col("failures") > 0).join(longest, "email_key").select(
        "email_key", "attempts", "failures", F.col("longest_streak").cast("long").alias("longest_streak"),
        "last_failure_ts",
    )
