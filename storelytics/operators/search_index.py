"""A stored index of product names, which answers many searches without going through the catalog for each.

The index lists, for every piece of one to three letters, the products whose names
hold it. A search looks up the rarest piece of its term, and only the products found
there are compared with the whole term. Terms of wildcards alone look up the empty
piece, which every name holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.session import spread
from storelytics.sources.store import table_path, write_tables

PIECE = 3


def write_index(products: DataFrame, product_categories: DataFrame, categories: DataFrame, path: str) -> None:
    """Index the names of all products that have a category, in the new folder ``path``.

    Rows are in the order of their pieces, so a lookup reads only the files and
    blocks that can hold its piece.
    """
    linked = product_categories.join(categories.select("category_id"), "category_id", "left_semi").select("product_id")
    names = products.join(linked, "product_id", "left_semi").select("product_id", F.lower("name").alias("name"))
    held = F.array_distinct(F.concat(F.array(F.lit("")), *[_pieces(F.col("name"), size) for size in range(1, PIECE + 1)]))
    pieces = names.select(F.explode(held).alias("piece"), "product_id")
    write_tables({"names": names, "pieces": pieces.repartitionByRange("piece", "product_id").sortWithinPartitions("piece")}, path)


def _pieces(text: Column, size: int) -> Column:
    """All pieces of ``size`` letters; none if the text is shorter."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.coalesce(F.transform(starts, lambda i: text.substr(i, F.lit(size))), F.array().cast("array<string>"))


def search(spark: SparkSession, path: str, terms: DataFrame) -> DataFrame:
    """(term, product_id): the products whose names hold each distinct ``term``, by the index below ``path``.

    Case doesn't matter; ``_`` stands for any one character and ``%`` for any number of
    them. Null terms match nothing.
    """
    names, pieces = (spark.read.parquet(table_path(path, name)) for name in ("names", "pieces"))
    asked = terms.select("term", F.lower("term").alias("wanted")).where("term is not null").distinct()
    literal = F.filter(F.split("wanted", "[%_]"), lambda run: run != "")
    parts = F.flatten(F.transform(literal, lambda run: F.when(F.length(run) < PIECE, F.array(run)).otherwise(_pieces(run, PIECE))))
    parts = F.when(F.size(literal) > 0, F.array_distinct(parts)).otherwise(F.array(F.lit("")))
    needed = asked.select("term", "wanted", F.explode(parts).alias("piece"))

    sizes = pieces.join(needed.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("products"))
    rarest = (
        needed.join(sizes, "piece", "left")
        .groupBy("term", "wanted")
        .agg(F.min_by("piece", F.coalesce("products", F.lit(0))).alias("piece"))
    )
    # A pattern is only matched with names that hold its longest part without wildcards; without any, that part is the term.
    longest = F.aggregate(literal, F.lit(""), lambda found, run: F.when(F.length(run) > F.length(found), run).otherwise(found))
    patterns = rarest.select(
        "piece", "term", longest.alias("longest"), F.col("wanted").rlike("[%_]").alias("wild"),
        F.concat(F.lit("%"), F.replace("wanted", F.lit("\\"), F.lit("\\\\")), F.lit("%")).alias("pattern"),
    )
    found = spread(pieces.join(rarest.select("piece").distinct(), "piece", "left_semi"), "product_id")
    return (
        found.join(names, "product_id")
        .join(patterns, "piece")
        .where(F.contains("name", "longest") & (~F.col("wild") | F.expr("name like pattern")))
        .select("term", "product_id")
    )
