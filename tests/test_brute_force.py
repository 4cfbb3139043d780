"""Jobs without reference SQL, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest

from starloom.jobs import cleaning


def fold(s):
    return None if s is None else unicodedata.normalize("NFKD", s).encode(
        "ascii", "ignore").decode("ascii")


def city(s):
    return None if s is None else fold(s).strip().lower()


def zip_text(z):
    if z is None:
        return None
    return z.zfill(5) if z.isascii() and z.isdigit() and 1 <= len(z) <= 4 else z


def frame(folder, name):
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_ascii_fold_text(spark, folder):
    got = {r["raw_city"]: (r["folded"], r["city"])
           for r in cleaning.ascii_fold_text(spark, folder).collect()}
    raw = set()
    for table, col in cleaning.CITY_COLUMNS:
        name = {"customers": "shop_customers", "sellers": "shop_sellers",
                "geolocation": "shop_geolocation"}[table]
        raw |= {v for v in frame(folder, name)[col] if v is not None}
    assert set(got) == raw
    assert all(got[v] == (fold(v), city(v)) for v in raw)


def test_clean_customers(spark, folder):
    got = {r["customer_id"]: tuple(r) for r in cleaning.clean_customers(spark, folder).collect()}
    df = frame(folder, "shop_customers")
    df = df[df["customer_unique_id"].notna()].sort_values("row_pos")
    df = df.drop_duplicates("customer_id", keep="first")
    expected = {
        r.customer_id: (r.customer_id, r.customer_unique_id, zip_text(r.customer_zip_code_prefix),
                        city(r.customer_city),
                        None if r.customer_state is None else r.customer_state.strip().upper())
        for r in df.itertuples()}
    assert got == expected


def test_clean_sellers(spark, folder):
    got = {r["seller_id"]: tuple(r) for r in cleaning.clean_sellers(spark, folder).collect()}
    df = frame(folder, "shop_sellers").sort_values("row_pos").drop_duplicates("seller_id")
    expected = {
        r.seller_id: (r.seller_id, zip_text(r.seller_zip_code_prefix), city(r.seller_city),
                      None if r.seller_state is None else r.seller_state.upper())
        for r in df.itertuples()}
    assert got == expected


def test_clean_geolocation(spark, folder):
    got = {r[0]: tuple(r) for r in cleaning.clean_geolocation(spark, folder).collect()}
    df = frame(folder, "shop_geolocation").sort_values("row_pos")
    df["zip"] = df["geolocation_zip_code_prefix"].map(zip_text)
    df = df[df["zip"].notna()]
    expected = {}
    for z, g in df.groupby("zip", sort=False):
        lat = [v for v in g["geolocation_lat"] if v is not None]
        lng = [v for v in g["geolocation_lng"] if v is not None]
        cities = [v for v in g["geolocation_city"] if v is not None]
        states = [v for v in g["geolocation_state"] if v is not None]
        expected[z] = (z, sum(lat) / len(lat) if lat else None,
                       sum(lng) / len(lng) if lng else None,
                       city(cities[0]) if cities else None, states[0] if states else None)
    assert set(got) == set(expected)
    for z, e in expected.items():
        g = got[z]
        assert g[0] == e[0] and g[3:] == e[3:]
        for a, b in zip(g[1:3], e[1:3]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_approx_category_medians_rank_bound(spark, folder):
    got = {r["product_category_name"]: r
           for r in cleaning.approx_category_medians(spark, folder).collect()}
    df = frame(folder, "shop_products")
    df["product_category_name"] = df["product_category_name"].map(
        lambda v: "unknown" if v is None else v)
    for cat, g in df.groupby("product_category_name"):
        assert got[cat]["row_count"] == len(g)
        for m in ["product_name_lenght", "product_weight_g", "product_width_cm"]:
            values = sorted(v for v in g[m] if v is not None)
            n = len(values)
            if n == 0:
                assert got[cat][m] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][m]]
            assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_approx_step_counts_within_bound(spark, folder):
    exact = {r["step"]: r for r in cleaning.step_row_counts(spark, folder).collect()}
    approx = {r["step"]: r for r in cleaning.approx_step_counts(spark, folder).collect()}
    assert set(exact) == set(approx)
    for step, e in exact.items():
        a = approx[step]
        assert (a["rows_in"], a["rows_out"]) == (e["rows_in"], e["rows_out"])
        if e["keys_in"] < 1000:
            assert a["approx_keys_in"] == e["keys_in"]
        else:
            assert abs(a["approx_keys_in"] - e["keys_in"]) <= 0.05 * e["keys_in"]
