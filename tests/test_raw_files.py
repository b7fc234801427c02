"""Raw CSV folders: listing, encodings, profiling, inference and typed loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from orderhouse.sources import raw_files
from orderhouse.sources.store import TableStore


@pytest.fixture()
def folder(tmp_path):
    d = tmp_path / "raw"
    d.mkdir()
    # Invented rows for the test: one Latin-1 file with accents, one UTF-8 file
    # with dirty moments, quoted empties and padded text, and files to ignore.
    (d / "stores.csv").write_bytes("store_id,store_name,store_latitude\n1,Açaí Bom,-23.5\n2,  PADARIA  ,\n"
                                   .encode("latin-1"))
    (d / "orders.csv").write_text(
        "order_id,order_moment_created,order_amount,note,exported_at\n"
        '10,1/31/2021 7:05:09 PM,12.5,"a, quoted",2021-02-01 07:00:00\n'
        '11,2/30/2021 1:00:00 PM,1d,"",2021-02-01 07:00:00\n'
        "12,,7,plain,2021-02-01 07:00:00\n", encoding="utf-8")
    (d / "notes.txt").write_text("not a table")
    (d / "extra.CSV").write_text("a\n1\n")
    (d / "old").mkdir()
    (d / "old" / "hubs.csv").write_text("hub_id\n1\n")
    return str(d)


def test_catalog_lists_lower_case_csv_files_only(spark, folder):
    got = {r["table_name"]: (r["file_name"], r["size_bytes"]) for r in raw_files.csv_catalog(spark, folder).collect()}
    assert set(got) == {"stores", "orders"}
    assert got["stores"][1] == os.path.getsize(os.path.join(folder, "stores.csv"))
    with pytest.raises(AnalysisException):
        raw_files.csv_catalog(spark, folder + "/missing").collect()


def test_encoding_probe(spark, folder):
    files = raw_files.list_files(spark, folder)
    got = {r["table_name"]: (r["is_valid_utf8"], r["encoding"], r["n_invalid_lines"])
           for r in raw_files.encoding_probe(spark, files).collect()}
    assert got == {"stores": (False, "ISO-8859-1", 1), "orders": (True, "UTF-8", 0)}


def test_profile_keeps_text_as_written(spark, folder):
    got = {(r["table_name"], r["column_name"]): (r["position"], r["n_rows"], r["n_columns"], r["first_value"])
           for r in raw_files.profile_folder(spark, folder).collect()}
    assert got[("stores", "store_name")] == (2, 2, 3, "Açaí Bom")
    assert got[("orders", "note")] == (4, 3, 5, "a, quoted")
    assert got[("orders", "order_moment_created")][3] == "1/31/2021 7:05:09 PM"


def test_inference(spark, folder):
    got = {(r["table_name"], r["column_name"]): r["inferred_type"]
           for r in raw_files.infer_folder(spark, folder).collect()}
    assert got[("orders", "order_id")] == "BIGINT"
    assert got[("orders", "order_amount")] == "TEXT"           # '1d' is not a number
    assert got[("orders", "order_moment_created")] == "TEXT"   # 2/30/2021 does not parse
    assert got[("orders", "exported_at")] == "DATETIME"
    assert got[("stores", "store_latitude")] == "DOUBLE"


def test_ingest_types_and_reports(spark, folder):
    store = TableStore(spark, raw_files_root(spark), database="staging_test")
    report = {r["table_name"]: r for r in raw_files.ingest_folder(spark, folder, store).collect()}
    assert report["stores"]["encoding"] == "ISO-8859-1" and report["orders"]["n_rows"] == 3
    assert {r["status"] for r in report.values()} == {"loaded"}
    orders = {r["order_id"]: r for r in store.table("orders").collect()}
    assert orders[10]["order_moment_created"] == dt.datetime(2021, 1, 31, 19, 5, 9)
    assert orders[11]["order_moment_created"] is None and orders[11]["order_amount"] is None
    assert orders[12]["order_amount"] == 7.0 and orders[10]["note"] == "a, quoted"
    assert orders[11]["note"] is None and orders[10]["exported_at"] == "2021-02-01 07:00:00"
    names = {r["store_id"]: r["store_name"] for r in store.table("stores").collect()}
    assert names == {1: "Açaí Bom", 2: "  PADARIA  "}


def raw_files_root(spark) -> str:
    from orderhouse.sources.store import default_root
    return default_root(spark) + "/tests"


def test_create_typed_tables_are_empty(spark, folder):
    store = TableStore(spark, raw_files_root(spark), database="staging_empty")
    desc = {(r["table_name"], r["column_name"]): r["spark_type"]
            for r in raw_files.create_typed_tables(spark, folder, store).collect()}
    assert desc[("orders", "exported_at")] == "timestamp_ntz" and desc[("orders", "order_id")] == "bigint"
    assert store.count("orders") == 0
    raw_files.create_typed_tables(spark, folder, store)
    assert store.count("stores") == 0


def test_typed_read_and_numeric_report(spark, folder):
    schema = StructType.fromDDL("order_id bigint, order_moment_created string, order_amount double, "
                                "note string, exported_at timestamp_ntz")
    rows = {r["order_id"]: r for r in raw_files.read_typed_csv(
        spark, folder + "/orders.csv", schema).collect()}
    assert rows[10]["exported_at"] == dt.datetime(2021, 2, 1, 7)
    assert rows[11]["order_amount"] is None and rows[12]["order_moment_created"] is None
    rep = {(r["table_name"], r["column_name"]): (r["n_values"], r["n_parsed"], r["n_lost"])
           for r in raw_files.numeric_coercion_report(spark, folder).collect()}
    assert rep[("orders", "order_amount")] == (3, 2, 1)
    assert rep[("stores", "store_latitude")] == (1, 1, 0)


def test_integers_too_long_for_bigint_stay_text(spark):
    text = spark.createDataFrame([("12345678901234567890", "1"), ("7", "9223372036854775807")], "code string, n string")
    inferred = {r["column_name"]: r["inferred_type"] for r in raw_files.infer_types(text).collect()}
    assert inferred == {"code": "TEXT", "n": "BIGINT"}
    rows = text.select(*raw_files.staging_projection(text, inferred)).collect()
    assert {tuple(r) for r in rows} == {("12345678901234567890", 1), ("7", 9223372036854775807)}


def test_every_record_and_file_counts(spark, tmp_path):
    """Quoted line breaks keep a record whole; empty and unreadable files are reported and stop nothing."""
    d = tmp_path / "raw"
    d.mkdir()
    (d / "notes.csv").write_bytes('id,text\n1,"two\nlines"\n2,"a ""quote""\r\nand, more"\n3,plain\n'.encode())
    (d / "empty.csv").write_bytes(b"")
    (d / "header.csv").write_bytes(b"id,cost\n")
    (d / "broken.csv").symlink_to(tmp_path / "gone.csv")
    (d / "_x.csv").write_bytes(b"id\n1\n")
    (d / "folder.csv").mkdir()
    names = {r["table_name"]: r["size_bytes"] for r in raw_files.csv_catalog(spark, str(d)).collect()}
    assert names["empty"] == 0 and {"notes", "header", "_x"} < set(names) and "folder" not in names
    store = TableStore(spark, raw_files_root(spark), database="staging_whole")
    report = {r["table_name"]: (r["n_rows"], r["status"]) for r in raw_files.ingest_folder(spark, str(d), store).collect()}
    assert report["notes"] == (3, "loaded") and report["header"] == (0, "loaded") and report["empty"] == (None, "failed")
    assert {r["id"]: r["text"] for r in store.table("notes").collect()} == {1: "two\nlines", 2: 'a "quote"\r\nand, more', 3: "plain"}


def test_conversion_report_counts_lost_values(spark, folder):
    store = TableStore(spark, raw_files_root(spark), database="staging_exempt")
    got = {(r[0], r[1]): tuple(r[2:]) for r in raw_files.conversion_report(spark, folder, store, {"orders": ["order_amount"]}).collect()}
    assert got[("orders", "order_amount")] == ("inferred", "string", 3, 0)
    assert got[("orders", "order_moment_created")] == ("timestamp", "timestamp_ntz", 2, 1)
    assert got[("stores", "store_latitude")] == ("number", "double", 1, 0)
    assert got[("orders", "exported_at")] == ("inferred", "string", 3, 0) and len(got) == 8
    assert {r["order_amount"] for r in store.table("orders").collect()} == {"12.5", "1d", "7"}


def test_losses_are_counted_with_the_types(spark, tmp_path):
    """The report reads no raw file again; rows without values, repeated rows and files without rows count as they are."""
    d = tmp_path / "raw"
    d.mkdir()
    (d / "fees.csv").write_text('fee,paid_date,note\n1.5,1/31/2021 7:05:09 PM,a\n1.5,1/31/2021 7:05:09 PM,a\n1d,never,""\n,,\n')
    (d / "header.csv").write_text("id,cost\n")
    (d / "empty.csv").write_text("")
    # Made-up corrupted text: a number that ends in a stray control character cannot be stored as one.
    (d / "sizes.csv").write_text("size,code\n1.5,7\n2.5\u0085,8\n", encoding="utf-8")
    store = TableStore(spark, raw_files_root(spark), database="staging_losses")
    report = raw_files.conversion_report(spark, str(d), store)
    assert report.inputFiles() == []
    assert {tuple(r) for r in report.collect()} == {
        ("fees", "fee", "number", "double", 3, 1), ("fees", "paid_date", "timestamp", "timestamp_ntz", 3, 1),
        ("fees", "note", "inferred", "string", 2, 0),
        ("sizes", "size", "inferred", "double", 2, 1), ("sizes", "code", "inferred", "bigint", 2, 0),
        ("header", "id", "inferred", "string", 0, 0), ("header", "cost", "number", "double", 0, 0)}
    when = dt.datetime(2021, 1, 31, 19, 5, 9)
    rows = sorted(map(tuple, store.table("fees").collect()), key=str)
    assert rows == [(1.5, when, "a"), (1.5, when, "a"), (None, None, None), (None, None, None)]


def test_a_load_infers_only_types_that_names_leave_open(spark, tmp_path, monkeypatch):
    d = tmp_path / "raw"
    d.mkdir()
    (d / "fees.csv").write_text("id,fee,paid_date\n1,1.5,1/31/2021 7:05:09 PM\n1,x,\n,,\n")
    (d / "costs.csv").write_text("cost,time\n1,2\n1,2\n,soon\n")
    (d / "empty.csv").write_text("")
    infer, seen = raw_files.infer_types, []
    monkeypatch.setattr(raw_files, "infer_types", lambda text, *named: seen.append(text.columns) or infer(text, *named))
    store = TableStore(spark, raw_files_root(spark), database="staging_open")
    report = {r["table_name"]: tuple(r)[1:] for r in raw_files.ingest_folder(spark, str(d), store).collect()}
    assert seen == [["id"]]
    assert report == {"fees": ("UTF-8", 3, 3, "loaded"), "costs": ("UTF-8", 3, 2, "loaded"), "empty": ("UTF-8", None, None, "failed")}
    assert store.table("fees").dtypes == [("id", "bigint"), ("fee", "double"), ("paid_date", "timestamp_ntz")]
    assert sorted(map(tuple, store.table("costs").collect()), key=str) == [(1.0, 2.0), (1.0, 2.0), (None, None)]


@pytest.mark.parametrize("value, kind", [
    ("1/31/2021 7:05:09 PM", "DATETIME"), ("2021-01-31 19:05:09", "DATETIME"), ("2021-01-31T19:05:09", "TEXT"),
    ("2021/01/31 19:05:09", "TEXT"), ("1-31-2021 7:05:09 PM", "TEXT"), ("2/30/2021 7:05:09 PM", "TEXT"), ("19:05:09.123", "TEXT"),
    ("2021-01-31 19:05:09 1/31", "TEXT")])
def test_date_time_text_has_one_of_two_layouts(spark, value, kind):
    text = spark.createDataFrame([(value,), (None,), (value,)], "t string")
    assert raw_files.infer_types(text).first()["inferred_type"] == kind


def test_an_unreadable_file_stops_no_other(spark, folder, monkeypatch):
    probe = raw_files.layouts

    def failing(spark, files):
        if any(f.table == "stores" for f in files):
            raise OSError("stores.csv cannot be read")
        return probe(spark, files)

    monkeypatch.setattr(raw_files, "layouts", failing)
    store = TableStore(spark, raw_files_root(spark), database="staging_unreadable")
    report = {r["table_name"]: (r["n_rows"], r["status"]) for r in raw_files.ingest_folder(spark, folder, store).collect()}
    assert report == {"stores": (None, "failed"), "orders": (3, "loaded")}
