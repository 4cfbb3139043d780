"""CSV scans and manifest extraction on files the tests write."""

from __future__ import annotations

import os

import pytest

from starloom.sources import extract_sources, read_csv_table, source_paths
from starloom.specs import SOURCES, schema, S


def test_csv_scan_honours_quotes_newlines_and_null_tokens(spark, scratch):
    folder = scratch.replace("file:", "") + "/csv"
    os.makedirs(folder)
    # Made-up customer rows for the test.
    with open(f"{folder}/customers.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("customer_zip_code_prefix,customer_id,customer_unique_id,customer_city,"
                 "customer_state,row_pos\n")
        fh.write('01037,c1,u1,"São ""Paulo""\r\nnorte 🙂",SP,1\n')
        fh.write("NA,c2,N/A,,#N/A,2\n")
    df = read_csv_table(spark, folder, SOURCES["customers"].schema)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("c1", "u1", "01037", 'São "Paulo"\r\nnorte 🙂', "SP", 1),
                   ("c2", None, None, None, None, 2)]


def test_csv_scan_reads_crlf_rows(spark, scratch):
    folder = scratch.replace("file:", "") + "/crlf"
    os.makedirs(folder)
    with open(f"{folder}/sellers.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state,row_pos\r\n")
        fh.write('s1,1037,"a\r\nb",SP,1\r\ns2,,x,RJ,2\r\n')
    got = sorted(tuple(r) for r in read_csv_table(spark, folder, SOURCES["sellers"].schema).collect())
    assert got == [("s1", "1037", "a\nb", "SP", 1), ("s2", None, "x", "RJ", 2)]


def test_extract_reports_missing_empty_and_error(spark, sf001, scratch):
    folder = scratch.replace("file:", "") + "/broken"
    paths = source_paths(sf001)
    paths["sellers"] = f"{folder}/missing.parquet"
    empty = spark.createDataFrame([], SOURCES["category"].schema)
    empty.write.parquet(f"{folder}/empty.parquet")
    paths["category"] = f"{folder}/empty.parquet"
    spark.createDataFrame([("x",)], schema(("other", S))).write.parquet(f"{folder}/bad.parquet")
    paths["products"] = f"{folder}/bad.parquet"
    result = extract_sources(spark, paths)
    status = {s: (st, n) for s, st, n in result.status}
    assert status["sellers"] == ("missing", 0)
    assert status["category"] == ("empty", 0)
    assert status["products"] == ("error", 0)
    assert status["orders"][0] == "loaded" and status["orders"][1] > 0
    assert set(result.tables) == set(SOURCES) - {"sellers", "category", "products"}


@pytest.mark.parametrize("split", ["128m", "2k", "100b"])
def test_plain_csv_rows_keep_their_order_across_files(spark, scratch, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = plain_sellers(spark, scratch).orderBy("row_pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["seller_id"] for r in rows] == [f"s{i}" for i in range(500)]
    assert len({r["row_pos"] for r in rows}) == 500


def plain_sellers(spark, scratch):
    folder = scratch.replace("file:", "") + "/plain"
    os.makedirs(folder)
    # Made-up sellers; the second file is the larger one, so Spark reads it first.
    for name, ids in (("a", range(3)), ("b", range(3, 500))):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
            fh.writelines(f"s{i},1037,x,SP\n" for i in ids)
    return read_csv_table(spark, folder, SOURCES["sellers"].schema, multi_line=False)


def test_each_fault_is_named_with_its_file(spark, scratch):
    folder = scratch.replace("file:", "") + "/faulty"
    os.makedirs(folder)
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    # Made-up exports, three of them damaged.
    texts = {"sellers": header + "s1,1037,x,SP\n", "category": "product_category_name,product_category_name_english\n",
             "products": "", "customers": header.replace("seller_id", "customer_id,customer_unique_id").replace("seller", "customer")
             + "c,u,1,x,SP\n" * 500 + "c,u,1,x,SP,one,more\n"}
    paths = {name: f"{folder}/{name}.csv" for name in (*texts, "orders")}
    for name, text in texts.items():
        with open(paths[name], "w", encoding="utf-8") as fh:
            fh.write(text)
    result = extract_sources(spark, paths, "csv")
    assert {name: status for name, status, _ in result.status} == {
        "sellers": "loaded", "category": "empty", "products": "error", "customers": "error", "orders": "missing"}
    assert set(result.reasons) == set(paths) - {"sellers"} and set(result.tables) == {"sellers"}
    assert all(paths[name] in reason for name, reason in result.reasons.items())
    assert "one,more" in result.reasons["customers"] and "missing columns" in result.reasons["products"]
