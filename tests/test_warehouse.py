"""Warehouse operators against plain-Python definitions on rows built by the test."""

import math
import random

from pyspark.sql import functions as F

from quarry.operators.warehouse import ab_conversion, anchor_decompose, anchor_rebuild, as_of_join, vault_bridge, vault_load


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(9)
    facts = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, *range(20)])) for i in range(200)]
    snaps = [(rnd.choice(["a", "b", "c", None]), rnd.choice([None, *range(20)]), f"v{j}") for j in range(60)]
    fdf = spark.createDataFrame(facts, "fid int, k string, t int")
    sdf = spark.createDataFrame(snaps, "k string, rt int, v string").dropDuplicates(["k", "rt"])
    kept = [tuple(r) for r in sdf.collect()]
    got = {r.fid: (r.s_rt, r.s_v) for r in as_of_join(fdf, sdf, "k", "t", "rt", "s").collect()}
    for fid, k, t in facts:
        best = None
        for sk, rt, v in kept:
            if k is not None and t is not None and sk == k and rt is not None and rt <= t and (best is None or rt > best[0]):
                best = (rt, v)
        assert got[fid] == (best or (None, None))


def test_ab_conversion_z_score(spark):
    rows = [(0, 4)] * 30 + [(0, 1)] * 70 + [(1, 4)] * 45 + [(1, 2)] * 55 + [(None, 4)] * 5
    r = ab_conversion(spark.createDataFrame(rows, "arm int, result int")).first()
    p1, p2, p = 0.30, 0.45, 75 / 200
    z = (p2 - p1) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert (r.n_rules, r.sales_rules, r.n_model, r.sales_model) == (100, 30, 100, 45)
    assert math.isclose(r.z_score, z)


def test_anchor_model_joins_back(spark):
    rows = [(1, "Ann", "X"), (2, None, "Y"), (3, "Cy", None), (4, "Di", "X")]
    df = spark.createDataFrame(rows, "id int, name string, seg string")
    parts = anchor_decompose(df, "id", ["name", "seg"], knots=["seg"])
    assert sorted(map(tuple, anchor_rebuild(parts, "id", ["name", "seg"], ["seg"]).collect()), key=str) == sorted(rows, key=str)


def test_hourly_mean_by_time_text(spark):
    from quarry.operators.relational import hourly_mean

    # Made-up readings for the test.
    rows = [("2024-03-01T10:05:00+08:00", 20.0), ("2024-03-01T10:55:00+08:00", None), ("2024-03-01T10:59:59+08:00", 22.0),
            ("2024-03-01T11:00:00+08:00", 25.0)]
    df = spark.createDataFrame(rows, "timestamp string, temp double")
    got = sorted(map(tuple, hourly_mean(df, "timestamp", "temp").collect()))
    assert got == [("2024-03-01T10", 21.0), ("2024-03-01T11", 25.0)]


def test_vault_keeps_changes_and_no_loose_ends(spark):
    spec = dict(hubs={"deal": ["deal"], "client": ["client"]}, links={"deal_client": ["deal", "client"]},
                satellites={"client_name": ("client", ["name"])}, source_id="test")
    stored: dict = {}

    def load(hour: int, rows: list) -> dict[str, int]:
        source = spark.createDataFrame(rows, "deal int, client string, name string")
        new = vault_load(source, load_dttm=F.lit(f"2024-01-01 {hour:02}:00:00").cast("timestamp"), existing=stored, **spec)
        counts = {t: df.count() for t, df in new.items()}
        for t, df in new.items():
            rows = df.collect()
            df = spark.createDataFrame(rows, df.schema)
            stored[t] = stored[t].unionByName(df) if t in stored else df
        return counts

    first = [(1, "a", "Ann"), (2, "a", "Ann"), (3, None, "Nobody"), (4, "b", None), (4, "b", "Bo")]
    assert load(1, first) == {"hub_deal": 4, "hub_client": 2, "link_deal_client": 3, "sat_client_name": 3}
    assert set(load(2, first).values()) == {0}
    assert load(3, [(1, "a", "")])["sat_client_name"] == 1
    assert load(4, [(1, "a", None)])["sat_client_name"] == 1
    assert load(5, [(1, "a", "Ann")])["sat_client_name"] == 1
    ends = {"deal_hk": stored["hub_deal"], "client_hk": stored["hub_client"]}
    bridge = vault_bridge(stored["link_deal_client"], ends)
    assert sorted((r.deal, r.client) for r in bridge.collect()) == [(1, "a"), (2, "a"), (4, "b")]
