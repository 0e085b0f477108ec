"""Snapshot updates: the laws of a whole run, and changes between made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

from storelytics.operators import changes
from storelytics.operators.order_intake import current_owner_address
from storelytics.plans import snapshot_jobs
from storelytics.plans.sql import reference_sql
from storelytics.session import new_run_dir
from storelytics.sources.store import read_store, read_table, table_path
from tests.compare import duckdb_result

LOGS = ("catalog_lines", "order_requests", "order_events", "account_requests")
OWNER = "0x" + "ab" * 20


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(spark, request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, snapshot_jobs.run_store_update(spark, root, owner_address=OWNER)


def test_snapshot_holds_what_the_logs_ask_for(spark, run):
    root, path = run
    before, after = read_store(spark, root), read_store(spark, path)
    counts = {name: changes.count_changes(old, after.tables()[name]).first() for name, old in before.tables().items()}
    for name, row in counts.items():
        assert row.rows_after == row.rows_before + row.added - row.removed == after.tables()[name].count()
        assert row.removed == 0 or name == "users"

    def total(job, column):
        return duckdb_result(f"SELECT coalesce(sum({column}), 0)::BIGINT FROM ({reference_sql(job)})", root)[1][0][0]

    assert counts["products"].added == total("catalog_upload", "products_added")
    assert counts["store_orders"].added == counts["escrows"].added == total("order_intake", "(error IS NULL)::INT")
    assert counts["order_lines"].added == total("order_intake", "item_count")
    deleted = total("account_requests_stream", "(error IS NULL AND kind = 'delete')::INT")
    registered = total("account_requests_stream", "(error IS NULL AND kind LIKE 'register%')::INT")
    assert counts["users"].added - counts["users"].removed == registered - deleted
    assert read_table(spark, path, "escrows").where(F.col("owner_address") == OWNER).count() == counts["escrows"].added


def test_a_further_run_without_requests_changes_nothing(spark, run):
    root, path = run
    logs = new_run_dir(spark, "test_logs")
    for name in LOGS:
        read_table(spark, root, name).limit(0).write.parquet(table_path(logs, name))
    rows = snapshot_jobs.store_update_run(spark, path, logs=logs, owner_address=OWNER).collect()
    assert len(rows) == 7
    assert all((row.added, row.removed, row.changed) == (0, 0, 0) for row in rows)


def test_ids_of_deleted_accounts_are_not_given_again(spark, run):
    root, path = run
    logs = new_run_dir(spark, "test_logs")
    for name in LOGS[:3]:
        read_table(spark, root, name).limit(0).write.parquet(table_path(logs, name))
    schema = read_table(spark, root, "account_requests").schema
    # Made-up requests: an account comes and goes, and another run adds one.
    def request(i, kind, email):
        return i, None, kind, email, "password1", "f", "s"

    requests = [request(1, "register_customer", "made.up@shop.com"), request(2, "delete", "made.up@shop.com")]
    spark.createDataFrame(requests, schema).write.parquet(table_path(logs, "account_requests"))
    second = snapshot_jobs.run_store_update(spark, path, logs=logs, owner_address=OWNER)
    given = read_table(spark, second, "users").agg(F.max("user_id")).first()[0]
    last = spark.read.parquet(table_path(second, "last_ids")).first().last_id
    assert last > given
    more = new_run_dir(spark, "test_logs")
    for name in LOGS[:3]:
        read_table(spark, root, name).limit(0).write.parquet(table_path(more, name))
    spark.createDataFrame(requests[:1], schema).write.parquet(table_path(more, "account_requests"))
    third = read_table(spark, snapshot_jobs.run_store_update(spark, second, logs=more, owner_address=OWNER), "users")
    assert third.where("email = 'made.up@shop.com'").first().user_id == last + 1


def test_changes_bring_an_old_copy_up_to_date(spark):
    schema = "id long, b string, a double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (3, "z", None), (4, "same", None), (5, "gone", 0.0)], schema)
    new = spark.createDataFrame([(1, "X", 9.0), (2, "y", 2.0), (3, "z", 3.0), (4, "same", None), (6, None, None)], schema)
    found = snapshot_jobs.sync_snapshot(spark, {"t": old}, {"t": new})
    assert sorted(map(tuple, found.collect())) == [
        ("t", "1", "changed", ["a", "b"]),
        ("t", "2", "changed", ["b"]),
        ("t", "3", "changed", ["a"]),
        ("t", "5", "deleted", None),
        ("t", "6", "inserted", None),
    ]
    updated = changes.apply_changes(old, changes.row_changes(old, new))
    assert sorted(map(tuple, updated.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    assert tuple(changes.count_changes(old, new).first()) == (5, 1, 1, 3, 5)


def test_new_tables_are_read_once_for_their_changes_and_checksums(spark, monkeypatch):
    summed, checksum = [], changes.checksum
    monkeypatch.setattr(changes, "checksum", lambda table: summed.append(table) or checksum(table))
    schema = "id long, a string, b double"
    old = spark.createDataFrame([(1, "x", None), (2, None, 2.0)], schema)
    new = spark.createDataFrame([("y", 2.0, 2), (None, None, 3)], "a string, b double, id long")
    assert snapshot_jobs.sync_snapshot(spark, {"t": old, "empty": old.limit(0)}, {"t": new, "empty": old.limit(0)}).count() == 3
    assert len(summed) == 2 and all(table.inputFiles() for table in summed)  # the written copies alone
    monkeypatch.setattr(changes, "apply_changes", lambda table, found: table)
    with pytest.raises(ValueError, match="updated copy of t differs"):
        snapshot_jobs.sync_snapshot(spark, {"t": old}, {"t": new})


def test_equal_tables_are_told_by_their_checksums(spark, monkeypatch):
    schema = "id long, a string, b string"
    rows = [(1, "x", None), (2, None, "x"), (3, "", "y")]
    table, turned = spark.createDataFrame(rows, schema), spark.createDataFrame(rows[::-1], schema)
    assert not changes.same_rows(table, spark.createDataFrame([(1, None, "x"), *rows[1:]], schema))
    monkeypatch.setattr(changes, "row_changes", None)  # equal tables need no comparison row by row
    assert changes.same_rows(table, turned)


def test_changes_are_counted_without_moving_texts(spark, monkeypatch):
    compared, side_by_side = [], changes._side_by_side
    monkeypatch.setattr(changes, "_side_by_side", lambda *tables: compared.extend(tables) or side_by_side(*tables))
    schema = "id string, a string, b string, n long"
    old = spark.createDataFrame([("1", "x", None, 1), ("2", "x", "y", 2), ("3", "", "y", 3), (None, "x", "y", 4)], schema)
    new = spark.createDataFrame([("1", None, "x", 1), ("2", "x", "y", 2), ("3", None, "y", 3), ("4", "x", "y", 4)], schema)
    assert tuple(changes.count_changes(old, new).first()) == (4, 1, 1, 2, 4)
    assert len(compared) == 2 and "string" not in str([table.dtypes for table in compared])


def test_the_newest_orders_owner_is_found_without_joining_tables(spark, monkeypatch):
    orders = spark.createDataFrame([(1, 5, "a"), (2, 7, "b"), (3, 7, None)], "order_id long, created_at long, escrow_id string")
    escrows = spark.createDataFrame([("a", "first"), ("b", "second")], "escrow_id string, owner_address string")
    assert current_owner_address(orders, escrows.where("escrow_id = 'a'")) == "first"
    assert current_owner_address(orders.limit(0), escrows) is None
    monkeypatch.setattr(type(orders), "join", None)
    assert current_owner_address(orders, escrows) == "second"
