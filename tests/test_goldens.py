"""End-to-end scenarios: a catalog upload, searches, and sales statistics at
successive order states (made-up store data)."""

import datetime as dt

import pytest

from storelytics.operators.catalog import customer_order_history, search_categories, search_products
from storelytics.operators.catalog_upload import upload_catalog
from storelytics.operators.statistics import category_statistics, product_statistics
from storelytics.schema import CATALOG_LINES, CATEGORIES, ORDER_LINES, PRODUCT_CATEGORIES, PRODUCTS, STORE_ORDERS

T0 = dt.datetime(2026, 1, 1)
VALID = [
    "Category0,Product0,27.34", "Category0,Product1,41.44", "Category1|Category2,Product2,29.89",
    "Category2,Product3,37.36", "Category6,Product4,13.64", "Category3,Product5,26.33",
    "Category5,Product6,20.09", "Category4,Product7,47.75", "Category4,Product8,15.47",
    "Category0,Product9,41.3", "Category0|Category1|Category2,Product10,17.98",
]


def _files(spark, files):
    rows = []
    for i, (name, body) in enumerate(files):
        rows += [(name, n, line, T0 + dt.timedelta(days=i), "owner@example.com") for n, line in enumerate(body)]
    return spark.createDataFrame(rows, CATALOG_LINES)


@pytest.fixture(scope="module")
def catalog(spark):
    empty = [spark.createDataFrame([], s) for s in (PRODUCTS, CATEGORIES, PRODUCT_CATEGORIES)]
    bad = [
        ("bad_count.csv", VALID[:2] + ["Category1,Product2"]),
        ("bad_price.csv", [VALID[0], "Category0,Product1,x"]),
        ("bad_negative.csv", [VALID[0], "Category0,Product1,-1.2"]),
    ]
    again = ("again.csv", VALID[:2])
    result = upload_catalog(_files(spark, bad + [("valid.csv", VALID), again]), *empty)
    return result


def test_catalog_upload_goldens(catalog):
    verdicts = {r.file: r.error for r in catalog.file_verdicts.collect()}
    assert verdicts == {
        "bad_count.csv": "Incorrect number of values on line 2.",
        "bad_price.csv": "Incorrect price on line 1.",
        "bad_negative.csv": "Incorrect price on line 1.",
        "valid.csv": None,
        "again.csv": "Product Product0 already exists.",
    }
    products = {r.name: r.product_id for r in catalog.products.collect()}
    assert products == {f"Product{i}": i + 1 for i in range(11)}
    assert sorted(r.name for r in catalog.categories.collect()) == [f"Category{i}" for i in range(7)]


def _search(catalog, name="", category=""):
    hits = search_products(catalog.products, catalog.product_categories, catalog.categories, name, category)
    return hits, sorted(r.name for r in hits.collect()), sorted(r.name for r in search_categories(hits).collect())


@pytest.mark.parametrize(
    "name,category,products,categories",
    [
        ("", "", [f"Product{i}" for i in range(11)], [f"Category{i}" for i in range(7)]),
        ("0", "", ["Product0", "Product10"], ["Category0", "Category1", "Category2"]),
        ("2", "", ["Product2"], ["Category1", "Category2"]),
        ("", "5", ["Product6"], ["Category5"]),
        ("", "5,name=0", [], []),
        ("", "1", ["Product10", "Product2"], ["Category0", "Category1", "Category2"]),
        ("0", "1", ["Product10"], ["Category0", "Category1", "Category2"]),
        ("PRODUCT1_", "", ["Product10"], ["Category0", "Category1", "Category2"]),
        ("%", "cat%6", ["Product4"], ["Category6"]),
    ],
)
def test_search_goldens(catalog, name, category, products, categories):
    hits, got_products, got_categories = _search(catalog, name, category)
    assert got_products == sorted(products)
    assert got_categories == categories
    if name == "" and category == "":
        cats = {r.name: r.categories for r in hits.collect()}
        assert cats["Product10"] == ["Category0", "Category1", "Category2"]


ORDERS = {1: [(0, 2), (1, 3)], 2: [(0, 2), (1, 8)], 3: [(4, 22), (6, 22)], 4: [(5, 30)]}


def _orders(spark, statuses):
    rows, lines, item = [], [], 0
    for oid, status in enumerate(statuses, start=1):
        total = 0.0
        for line, qty in ORDERS[oid]:
            item += 1
            lines.append((item, oid, line + 1, qty))
        rows.append((oid, total, status, T0 + dt.timedelta(hours=oid), "customer@example.com", f"e{oid}"))
    return spark.createDataFrame(rows, STORE_ORDERS), spark.createDataFrame(lines, ORDER_LINES)


@pytest.mark.parametrize(
    "statuses,product_rows,category_order",
    [
        ([2, 0], {"Product0": (2, 2), "Product1": (3, 8)}, [0, 1, 2, 3, 4, 5, 6]),
        ([2, 2], {"Product0": (4, 0), "Product1": (11, 0)}, [0, 1, 2, 3, 4, 5, 6]),
        ([2, 2, 0], {"Product0": (4, 0), "Product1": (11, 0), "Product4": (0, 22), "Product6": (0, 22)},
         [0, 1, 2, 3, 4, 5, 6]),
        ([2, 2, 2], {"Product0": (4, 0), "Product1": (11, 0), "Product4": (22, 0), "Product6": (22, 0)},
         [5, 6, 0, 1, 2, 3, 4]),
        ([2, 2, 2, 0], {"Product0": (4, 0), "Product1": (11, 0), "Product4": (22, 0), "Product6": (22, 0),
                        "Product5": (0, 30)}, [5, 6, 0, 1, 2, 3, 4]),
        ([2, 2, 2, 2], {"Product0": (4, 0), "Product1": (11, 0), "Product4": (22, 0), "Product6": (22, 0),
                        "Product5": (30, 0)}, [3, 5, 6, 0, 1, 2, 4]),
        ([1, 0], {"Product0": (0, 4), "Product1": (0, 11)}, [0, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_statistics_snapshots(spark, catalog, statuses, product_rows, category_order):
    orders, lines = _orders(spark, statuses)
    stats = {r.name: (r.sold, r.waiting) for r in product_statistics(catalog.products, lines, orders).collect()}
    assert stats == product_rows
    ranked = category_statistics(catalog.categories, catalog.product_categories, lines, orders).orderBy("rank")
    assert [r.name for r in ranked.collect()] == [f"Category{i}" for i in category_order]


def test_multi_category_product_counts_in_each_category(spark, catalog):
    orders = spark.createDataFrame([(1, 89.9, 2, T0, "c@example.com", "e1")], STORE_ORDERS)
    lines = spark.createDataFrame([(1, 1, 11, 5)], ORDER_LINES)
    ranked = category_statistics(catalog.categories, catalog.product_categories, lines, orders)
    sold = {r.name: r.sold for r in ranked.collect()}
    assert sold["Category0"] == sold["Category1"] == sold["Category2"] == 5
    assert sum(sold.values()) == 15


def test_order_history_for_one_customer(spark, catalog):
    orders = spark.createDataFrame(
        [(1, 179.0, 0, dt.datetime(2026, 3, 5, 14, 7, 9, 123456), "a@example.com", "e1"),
         (2, 0.0, 7, T0, "b@example.com", "e2")],
        STORE_ORDERS,
    )
    lines = spark.createDataFrame([(2, 1, 2, 3), (1, 1, 1, 2)], ORDER_LINES)
    hist = customer_order_history(orders, lines, catalog.products, catalog.product_categories, catalog.categories,
                                  email="a@example.com").collect()
    assert len(hist) == 1
    row = hist[0]
    assert (row.status, row.timestamp, row.price) == ("CREATED", "2026-03-05T14:07:09Z", 179.0)
    assert [(p.name, p.quantity, p.categories) for p in row.products] == [
        ("Product0", 2, ["Category0"]), ("Product1", 3, ["Category0"])
    ]
    other = customer_order_history(orders, lines, catalog.products, catalog.product_categories, catalog.categories,
                                   email="b@example.com").first()
    assert (other.status, other.products) == ("", [])


def test_raw_csv_files_to_catalog(spark, scratch):
    import os
    import tempfile
    import time

    from storelytics.sources.uploads import read_catalog_files

    folder = tempfile.mkdtemp(dir=scratch)
    # Made-up upload files: a valid one with a Latin-1 name, then one reusing a name.
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write("Cuisine|Caf\xe9,Cr\xe8me Jar,2.5\nCuisine,\"Pan, large\",10\n".encode("latin-1"))
    time.sleep(1.1)
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write("Other,CRÈME JAR,1\n".encode("latin-1"))
    lines = read_catalog_files(spark, folder, uploaded_by="owner@example.com")
    empty = [spark.createDataFrame([], s) for s in (PRODUCTS, CATEGORIES, PRODUCT_CATEGORIES)]
    result = upload_catalog(lines, *empty)
    got = {os.path.basename(r.file): (r.error, r.products_added) for r in result.file_verdicts.collect()}
    assert got == {"a.csv": (None, 2), "b.csv": ("Product CRÈME JAR already exists.", 0)}
    assert sorted(r.name for r in result.products.collect()) == ["Crème Jar", "Pan, large"]
    assert sorted(r.name for r in result.categories.collect()) == ["Café", "Cuisine"]
