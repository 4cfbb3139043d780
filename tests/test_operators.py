"""Generic operators on small hand-made frames, with nulls, ties and repeats."""

from __future__ import annotations

from starloom.operators import (
    approx_group_median,
    check_foreign_key,
    check_not_null,
    check_unique,
    failing_rows,
    group_first,
    group_mean,
    group_median,
    impute_group_median,
    insert_if_absent,
    keep_first,
    upsert_all,
    upsert_columns,
)
from starloom.operators.frame import pack_ids, unpack_ids


def rows(df):
    """Rows in a fixed order; None sorts first."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_keep_first_uses_file_order_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 3), ("a", 9, 1), ("b", None, 2), (None, 5, 7), (None, 6, 4)],
        "k string, v int, row_pos long")
    assert rows(keep_first(df, ["k"])) == [(None, 6, 4), ("a", 9, 1), ("b", None, 2)]


def test_keep_first_with_custom_order(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 9, 1)], "k string, v int, row_pos long")
    assert rows(keep_first(df, ["k"], ["v"])) == [("a", 1, 3)]


def test_group_first_takes_each_columns_first_non_null(spark):
    df = spark.createDataFrame(
        [("z", 1.0, None, "SP", 1), ("z", 3.0, "Á", "RJ", 2), ("z", None, "b", None, 3),
         (None, 9.0, "x", "x", 0)],
        "zip string, lat double, city string, state string, row_pos long")
    first = rows(group_first(df, ["zip"], ["city", "state"]))
    assert first == [("z", "Á", "SP")]
    assert rows(group_mean(df, ["zip"], ["lat"])) == [("z", 2.0)]


def test_median_and_imputation(spark):
    df = spark.createDataFrame(
        [("a", "c1", 1.0, 1), ("a", "c1", 9.0, 2), ("b", "c1", None, 3),
         ("d", "c2", None, 4), ("e", "c1", 4.0, 5)],
        "id string, cat string, w double, row_pos long")
    med = dict((r[0], r[2]) for r in group_median(df, ["cat"], ["w"]).collect())
    assert med == {"c1": 4.0, "c2": None}
    filled = rows(impute_group_median(df, ["cat"], ["w"]).select("id", "w"))
    assert filled == [("a", 1.0), ("a", 9.0), ("b", 4.0), ("d", None), ("e", 4.0)]
    even = spark.createDataFrame([("c", 1.0), ("c", 4.0)], "cat string, w double")
    assert group_median(even, ["cat"], ["w"]).first()["w"] == 2.5


def test_approx_median_is_a_member_near_the_middle(spark):
    df = spark.range(0, 1001).selectExpr("'g' AS g", "CAST(id AS DOUBLE) AS v")
    got = approx_group_median(df, ["g"], ["v"]).first()
    assert got["row_count"] == 1001 and abs(got["v"] - 500) <= 0.01 * 1001 + 1


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([("k1", 1.0)], "k string, price double")
    batch = spark.createDataFrame(
        [("k1", 2.0, 1), ("k2", 5.0, 3), ("k2", 6.0, 2)], "k string, price double, row_pos long")
    assert rows(insert_if_absent(target, batch, ["k"])) == [("k1", 1.0), ("k2", 6.0)]


def test_upsert_all_overwrites_with_null(spark):
    target = spark.createDataFrame([("p1", "toys"), ("p2", "bed")], "k string, name string")
    batch = spark.createDataFrame([("p1", None), ("p3", "new")], "k string, name string")
    assert rows(upsert_all(target, batch, ["k"])) == [("p1", None), ("p2", "bed"), ("p3", "new")]


def test_upsert_columns_updates_only_listed_columns(spark):
    target = spark.createDataFrame([("c1", "u1", "old city"), ("c2", "u2", "x")],
                                   "k string, person string, city string")
    batch = spark.createDataFrame([("c1", "u9", None), ("c3", "u3", "y")],
                                  "k string, person string, city string")
    merged = rows(upsert_columns(target, batch, ["k"], ["city"]))
    assert merged == [("c1", "u1", None), ("c2", "u2", "x"), ("c3", "u3", "y")]


def test_checks(spark):
    child = spark.createDataFrame(
        [("o1", "p1"), ("o1", "p9"), ("o2", None), (None, "p9")], "order_id string, product_id string")
    parent = spark.createDataFrame([("p1",)], "product_id string")
    assert rows(check_unique(child, ["order_id"])) == [("o1", 2)]
    assert rows(check_not_null(child, ["order_id", "product_id"])) == [
        ("order_id", 1), ("product_id", 1)]
    fk = check_foreign_key(child, "product_id", parent, "product_id").first()
    assert (fk["orphan_rows"], fk["orphan_keys"]) == (2, 1)
    bad = failing_rows(child, [["order_id"]], ["order_id"],
                       [("product_id", parent, "product_id")])
    assert bad.count() == 3


def test_lookup_join_keeps_unmatched_and_repeats_listed_twice(spark):
    from starloom.operators import lookup_join

    products = spark.createDataFrame([("p1", "toys"), ("p2", "Toys"), ("p3", None)],
                                     "id string, cat string")
    lookup = spark.createDataFrame([("toys", "TOYS_EN"), ("toys", "toys_en")],
                                   "cat string, en string")
    got = rows(lookup_join(products, lookup, "cat").select("id", "en"))
    assert got == [("p1", "TOYS_EN"), ("p1", "toys_en"), ("p2", None), ("p3", None)]


def test_many_to_one_join_takes_listed_columns(spark):
    from starloom.operators import many_to_one_join

    items = spark.createDataFrame([("o1", 1), ("o1", 2), ("o9", 1)], "order_id string, item long")
    orders = spark.createDataFrame([("o1", "c1", 5)], "order_id string, customer string, x int")
    got = rows(many_to_one_join(items, orders, "order_id", ["customer"]))
    assert got == [("o1", 1, "c1"), ("o1", 2, "c1"), ("o9", 1, None)]


def test_fill_constant_and_project_rename(spark):
    from starloom.operators import fill_constant, project_rename

    df = spark.createDataFrame([(None, "x"), ("y", None)], "a string, b string")
    assert rows(fill_constant(df, {"a": "none"})) == [("none", "x"), ("y", None)]
    assert project_rename(df, {"b": "c"}).columns == ["c"]


def test_multiset_difference_counts_repeats_and_nulls(spark):
    from starloom.operators.compare import multiset_difference

    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1.0)], "k string, v double")
    b = spark.createDataFrame([("x", None), ("y", 1.0), ("z", 2.0)], "k string, v double")
    got = multiset_difference(a, b).first()
    assert (got["rows_first"], got["rows_second"], got["changed_rows"]) == (3, 3, 2)
    same = multiset_difference(a, a).first()
    assert same["changed_rows"] == 0


def test_multiset_difference_shuffles_no_texts(spark):
    from starloom.operators.compare import multiset_difference

    a = spark.createDataFrame([("ab", "c", 0.0), (None, "x", 1.5)], "s string, t string, n double")
    b = spark.createDataFrame([("a", "bc", -0.0), ("x", None, 1.5)], "s string, t string, n double")
    assert multiset_difference(a, b).first()["changed_rows"] == 4
    assert multiset_difference(a, a.selectExpr("s", "t", "IF(n = 0, -n, n) AS n")).first()["changed_rows"] == 0
    shuffles = [line for line in multiset_difference(a, b)._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("hashpartitioning(s" in line for line in shuffles)


def test_packed_ids_are_half_as_long_and_come_back_equal(spark):
    # Made-up ids: hex digits, upper case, an odd number of digits, other text, none and null.
    ids = ["00ff" * 8, "00FF" * 8, "abc", "é-1", "", None]
    df = spark.createDataFrame([(i, "ab", n) for n, i in enumerate(ids)], "order_id string, name string, order_item_id long")
    packed = pack_ids(df)
    assert packed.dtypes == [("order_id", "binary"), ("name", "string"), ("order_item_id", "bigint")]
    assert len(packed.where("order_item_id = 0").first()[0]) == 17
    assert packed.select("order_id").distinct().count() == len(ids)
    assert rows(unpack_ids(packed)) == rows(df)
    assert pack_ids(df, keep=["order_id"]).dtypes == df.dtypes
