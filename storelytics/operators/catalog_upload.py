"""Catalog upload: CSV lines to validated products, categories and links.

Each uploaded file is ``categories,name,price`` per line, categories joined by
``|``. Files apply one at a time in (uploaded_at, file) order; a file with any
bad line is rejected whole and changes nothing.

Line checks (first failure wins): fewer than three fields; a price that is
not a positive decimal number; a name repeated from an earlier line of the
file, or equal ignoring case to a catalog product -- including products added
by earlier accepted files.

The last rule makes files depend on each other. Files that pass every check
against the starting catalog are settled in rounds of a parallel greedy: per
name (ignoring case) the earliest accepted file blocks every later file
holding it, and a file is accepted once every earlier file sharing one of its
names is settled and none of them was accepted. Each round is a pair of
partial aggregates over (file, name) incidence; the number of rounds is the
longest chain of files conflicting one after another, usually one or two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.ids import max_id, with_sequential_ids
from storelytics.functions.rules import first_failure
from storelytics.session import materialize

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent, white space around.
PRICE_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The start of a quoted CSV field up to its closing quote, or to the end of the
# line without one. A quote is doubled inside, and ordinary anywhere else.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"?'
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Add the CSV fields of each line: ``n_fields``, ``categories_raw``,
    ``name`` and ``price_raw`` (empty strings for empty fields)."""
    unquoted = F.regexp_replace(F.col("line"), QUOTED_FIELD, "$1")
    commas = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    n_fields = F.when(F.col("line") == "", F.lit(0)).otherwise(commas + 1)
    parsed = F.from_csv(F.col("line"), "c0 STRING, c1 STRING, c2 STRING", CSV_OPTIONS)
    return lines.select(
        "*",
        n_fields.cast("int").alias("n_fields"),
        F.coalesce(parsed["c0"], F.lit("")).alias("categories_raw"),
        F.coalesce(parsed["c1"], F.lit("")).alias("name"),
        F.coalesce(parsed["c2"], F.lit("")).alias("price_raw"),
    )


def price_of(raw: Column) -> Column:
    """The parsed price of a decimal-number field, else null.

    The pattern guard comes first: a plain cast would also take forms such
    as ``1d`` or ``NaN`` that are not decimal numbers.
    """
    stripped = F.regexp_replace(raw, r"^\s+|\s+$", "")
    price = F.when(raw.rlike(PRICE_PATTERN), stripped.try_cast("double"))
    return F.when(F.abs(price) < float("inf"), price)  # 1e999 is no price


def _messages(line_no: Column, name: Column) -> dict[str, Column]:
    return {
        "count": F.format_string("Incorrect number of values on line %d.", line_no),
        "price": F.format_string("Incorrect price on line %d.", line_no),
        "name": F.format_string("Product %s already exists.", name),
    }


def check_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Judge each line against its own file and the starting catalog.

    Adds ``price``, ``name_key`` (lower case), ``intrinsic_error`` (null when
    the line passes) and ``valid_fields`` (at least three fields).
    """
    parsed = parse_catalog_lines(lines)
    price = price_of(F.col("price_raw"))
    parsed = parsed.withColumn("price", price).withColumn("name_key", F.lower("name"))
    complete = parsed.filter(F.col("n_fields") >= 3)
    first_seen = complete.groupBy("file", "name").agg(F.min("line_no").alias("_first_line"))
    catalog = products.select(F.lower("name").alias("name_key")).distinct().withColumn("_in_catalog", F.lit(True))
    judged = parsed.join(first_seen, ["file", "name"], "left").join(catalog, "name_key", "left")
    msg = _messages(F.col("line_no"), F.col("name"))
    error = first_failure([
        (F.col("n_fields") < 3, msg["count"]),
        (F.col("price").isNull() | ~(F.col("price") > 0), msg["price"]),
        ((F.col("_first_line") < F.col("line_no")) | F.col("_in_catalog"), msg["name"]),
    ])
    return judged.withColumn("intrinsic_error", error).withColumn("valid_fields", F.col("n_fields") >= 3).drop(
        "_first_line", "_in_catalog"
    )


def catalog_line_audit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line breaking a rule, judged alone against the given catalog."""
    checked = check_lines(lines, products)
    return checked.filter(F.col("intrinsic_error").isNotNull()).select(
        "file", "line_no", F.col("intrinsic_error").alias("error")
    )


@dataclass(frozen=True)
class UploadResult:
    file_verdicts: DataFrame
    products: DataFrame
    categories: DataFrame
    product_categories: DataFrame
    new_products: DataFrame


def _settle_files(files: DataFrame, incidence: DataFrame) -> DataFrame:
    """Accept or reject files that passed every check on their own.

    ``files``: (seq) of clean files; ``incidence``: distinct (seq, name_key)
    of all their lines. Returns (seq, accepted boolean).
    """
    state = files.select("seq", F.lit(None).cast("boolean").alias("accepted"))
    while True:  # the earliest open file is settled in every round
        state = materialize(state)
        if state.filter(F.col("accepted").isNull()).isEmpty():
            break
        inc = incidence.join(state, "seq")
        per_key = inc.groupBy("name_key").agg(
            F.min(F.when(F.coalesce(F.col("accepted"), F.lit(False)), F.col("seq"))).alias("_first_accepted"),
            F.min(F.when(F.col("accepted").isNull(), F.col("seq"))).alias("_first_open"),
        )
        undecided = inc.filter(F.col("accepted").isNull()).join(per_key, "name_key")
        decided = undecided.groupBy("seq").agg(
            F.max(F.coalesce(F.col("_first_accepted") < F.col("seq"), F.lit(False))).alias("_blocked"),
            F.min(F.col("_first_open") == F.col("seq")).alias("_ready"),
        )
        state = state.join(decided, "seq", "left").select(
            "seq",
            F.when(F.col("accepted").isNotNull(), F.col("accepted"))
            .when(F.col("_blocked"), F.lit(False))
            .when(F.col("_ready"), F.lit(True))
            .alias("accepted"),
        )
    return state


def _file_table(checked: DataFrame) -> DataFrame:
    """One row per file with its order number ``seq`` in (uploaded_at, file)."""
    files = checked.groupBy("file").agg(
        F.min("uploaded_at").alias("uploaded_at"),
        F.min("uploaded_by").alias("uploaded_by"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.col("intrinsic_error").isNotNull()).alias("_bad"),
    )
    return with_sequential_ids(files, ["uploaded_at", "file"], "seq", 0)


def judge_files(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """File verdicts in upload order, and the (seq, name_key) of accepted files'
    first accepted holder per name."""
    checked = materialize(checked)  # every round below reads it
    files = _file_table(checked)
    lines = checked.join(files.select("file", "seq"), "file")
    clean = files.filter(~F.col("_bad")).select("seq")
    incidence = materialize(lines.join(clean, "seq").select("seq", "name_key").distinct())
    settled = _settle_files(clean, incidence)
    accepted = settled.filter(F.col("accepted")).select("seq")
    first_holder = (
        incidence.join(accepted, "seq").groupBy("name_key").agg(F.min("seq").alias("_holder"))
    )
    rejected_lines = lines.join(accepted, "seq", "left_anti").join(first_holder, "name_key", "left")
    msg = _messages(F.col("line_no"), F.col("name"))
    line_error = F.coalesce(
        F.col("intrinsic_error"),
        F.when(F.col("valid_fields") & (F.col("_holder") < F.col("seq")), msg["name"]),
    )
    file_errors = (
        rejected_lines.withColumn("_error", line_error)
        .filter(F.col("_error").isNotNull())
        .groupBy("seq")
        .agg(F.min_by("_error", "line_no").alias("error"))
    )
    verdicts = (
        files.join(file_errors, "seq", "left")
        .join(accepted.withColumn("_ok", F.lit(True)), "seq", "left")
        .select(
            "seq", "file", "uploaded_at", "uploaded_by", "lines",
            F.when(F.col("_ok"), F.lit(None).cast("string")).otherwise(F.col("error")).alias("error"),
            F.when(F.col("_ok"), F.col("lines")).otherwise(F.lit(0)).cast("long").alias("products_added"),
        )
    )
    return verdicts, lines.join(accepted, "seq")


def upload_catalog(
    lines: DataFrame, products: DataFrame, categories: DataFrame, product_categories: DataFrame
) -> UploadResult:
    """Apply uploaded catalog files in order; return verdicts and the new catalog."""
    checked = check_lines(lines, products)
    verdicts, accepted_lines = judge_files(checked)
    accepted_lines = materialize(accepted_lines)

    new_products = with_sequential_ids(
        accepted_lines.select("seq", "line_no", "name", "price", "categories_raw"),
        ["seq", "line_no"], "product_id", max_id(products, "product_id"),
    )
    listed = new_products.select(
        "product_id", "seq", "line_no",
        F.posexplode(F.split(F.col("categories_raw"), r"\|", -1)).alias("pos", "category"),
    ).withColumn("category_key", F.lower("category"))
    existing = categories.groupBy(F.lower("name").alias("category_key")).agg(F.min("category_id").alias("category_id"))
    unseen = (
        listed.join(existing, "category_key", "left_anti")
        .groupBy("category_key")
        .agg(F.min_by(F.struct("seq", "line_no", "pos", "category"), F.struct("seq", "line_no", "pos")).alias("_f"))
        .select("category_key", "_f.seq", "_f.line_no", "_f.pos", F.col("_f.category").alias("name"))
    )
    new_categories = with_sequential_ids(
        unseen, ["seq", "line_no", "pos"], "category_id", max_id(categories, "category_id")
    )
    all_keys = existing.unionByName(new_categories.select("category_key", "category_id"))
    links = with_sequential_ids(
        listed.join(all_keys, "category_key").select("seq", "line_no", "pos", "product_id", "category_id"),
        ["seq", "line_no", "pos"], "link_id", max_id(product_categories, "link_id"),
    )
    return UploadResult(
        file_verdicts=verdicts,
        products=products.unionByName(new_products.select(*products.columns)),
        categories=categories.unionByName(new_categories.select(*categories.columns)),
        product_categories=product_categories.unionByName(links.select(*product_categories.columns)),
        new_products=new_products.select("product_id", "name", "price", "seq", "line_no"),
    )


def owner_upload_summary(verdicts: DataFrame) -> DataFrame:
    """Per owner and upload month: files, accepted, rejected, products and lines."""
    return verdicts.groupBy("uploaded_by", F.trunc(F.to_date("uploaded_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("rejected"),
        F.sum("products_added").cast("long").alias("products_added"),
        F.sum("lines").cast("long").alias("lines"),
    )
