"""Searches by the stored index equal searches through the whole catalog."""

import os

import pytest

from storelytics.operators.catalog import search_products
from storelytics.operators.search_index import search, write_index
from storelytics.session import new_run_dir
from storelytics.sources.store import read_table

# Short, common, rare, wild and unusual terms; two are the same but for their case.
TERMS = ["a", "A", "an", "the", "a_", "%", "_", "___________", "e%e", "zzzz", "é", "É", "", " ", "a\\b", "_n_", "Coff%", "1", "o s"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_finds_what_the_catalog_search_finds(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    products, links, categories = (read_table(spark, root, name) for name in ("products", "product_categories", "categories"))
    extra = spark.createDataFrame([(-1, "a\\b back", 1.0), (-2, "no category", 1.0), (-3, "", 1.0)], products.schema)
    more = spark.createDataFrame([(-1, -1, 1), (-3, -3, 1)], links.schema)
    products, links = products.union(extra).cache(), links.union(more).cache()
    path = new_run_dir(spark, "test_index")
    write_index(products, links, categories, path)
    found = {term: set() for term in TERMS}
    for row in search(spark, path, spark.createDataFrame([(t,) for t in [*TERMS, None, "a"]], "term string")).collect():
        assert row.product_id not in found[row.term]
        found[row.term].add(row.product_id)
    for term in TERMS:
        assert found[term] == {row.product_id for row in search_products(products, links, categories, term).collect()}, term
