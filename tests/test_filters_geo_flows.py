"""Filters, datasets, geohash and hexagon cells, flow graphs, alerts and statistics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlens.functions.geo import geohash_bounds, geohash_encode, hex_cell
from sensorlens.functions.stats import t_two_sided_p
from sensorlens.operators import alerts as Al
from sensorlens.operators import filters as Fl
from sensorlens.operators import flows as Fw
from sensorlens.operators.datasets import check_read_only, virtual_dataset
from sensorlens.operators.readings import drop_repeats, latest_per_sensor, status_paths


def test_compare_null_semantics(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), ("b", None)], "m string, v double")
    assert df.filter(Fl.compare(df, "m", "==", None)).count() == 1
    assert df.filter(Fl.compare(df, "v", ">=", 1.5)).count() == 1
    with pytest.raises(ValueError):
        Fl.compare(df, "v", ">", None)


def test_compare_epoch_millis_on_time_column(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 1, 0, 0, 1),), (dt.datetime(2026, 7, 31),)], "t timestamp")
    assert df.filter(Fl.compare(df, "t", ">", 1785542400000)).count() == 1


def test_in_list_with_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "m string")
    assert sorted(r["m"] or "" for r in df.filter(Fl.in_list(df, "m", ["a", None])).collect()) == ["", "a"]
    assert [r["m"] for r in df.filter(Fl.in_list(df, "m", ["a", None], negate=True)).collect()] == ["b"]
    with pytest.raises(ValueError):
        Fl.in_list(df, "m", [])


def test_relative_ranges():
    anchor = dt.datetime(2026, 9, 15)
    assert Fl.relative_range("last day", anchor) == (dt.datetime(2026, 9, 14), anchor)
    assert Fl.relative_range("last month", anchor) == (dt.datetime(2026, 8, 15), anchor)
    assert Fl.relative_range("previous calendar week", anchor) == (dt.datetime(2026, 9, 7), dt.datetime(2026, 9, 14))
    assert Fl.relative_range("previous calendar year", anchor) == (dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))
    assert Fl.relative_range("last month", dt.datetime(2026, 3, 31)) == (dt.datetime(2026, 2, 28), dt.datetime(2026, 3, 31))


def test_row_policy_predicate():
    rules = [
        {"rule_id": 1, "filter_type": "Regular", "roles": ["north"], "group_key": "g", "clause": "m = 'A'"},
        {"rule_id": 2, "filter_type": "Regular", "roles": ["north"], "group_key": "g", "clause": "m = 'B'"},
        {"rule_id": 3, "filter_type": "Regular", "roles": ["north"], "group_key": None, "clause": "v > 0"},
        {"rule_id": 4, "filter_type": "Base", "roles": ["north"], "group_key": None, "clause": "v < 100"},
        {"rule_id": 5, "filter_type": "Base", "roles": ["south"], "group_key": None, "clause": "v < 50"},
        {"rule_id": 6, "filter_type": "Regular", "roles": ["south"], "group_key": None, "clause": "v = 7"},
    ]
    assert Fl.row_policy_predicate(rules, {"north"}) == "((m = 'A') OR (m = 'B')) AND (v > 0) AND (v < 50)"
    assert Fl.row_policy_predicate([], {"north"}) is None


def test_select_columns_raises_on_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        Fl.select_columns(df, ["a", "zz"])
    assert Fl.select_columns(df, ["a", "b"], ["b"], {"a": "x"}).columns == ["x"]


@pytest.mark.parametrize("sql", ["DROP TABLE t", "SELECT 1; DROP TABLE t", "INSERT INTO t SELECT 1",
                                 "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a"])
def test_virtual_dataset_refuses_writes(sql):
    with pytest.raises(ValueError):
        check_read_only(sql)


def test_virtual_dataset_binds_parameters(spark):
    df = spark.createDataFrame([("Vila Açaí", 1.0), ("Outra", 2.0)], "m string, v double")
    out = virtual_dataset(spark, "SELECT m, v FROM places WHERE m = :place", {"places": df}, {"place": "Vila Açaí"})
    assert [r["v"] for r in out.collect()] == [1.0]


def test_ip_and_port_filters(spark):
    df = spark.createDataFrame([(3232235777,), (167772161,), (None,)], "ip long")
    assert df.filter(Fl.ip_range("ip", "IN", ["192.168.1.0/24"])).count() == 1
    assert df.filter(Fl.ip_range("ip", "NOT IN", ["192.168.1.0/24"])).count() == 1
    ports = spark.createDataFrame([(80,), (443,), (22,)], "p int")
    assert ports.filter(Fl.port_filter("p", "IN", ["https", 22])).count() == 2


def test_geohash_known_point(spark):
    df = spark.createDataFrame([(40.71277496, -74.00597306)], "lat double, lon double")
    row = df.select(geohash_encode(F.col("lat"), F.col("lon"), 12).alias("g12"),
                    geohash_encode(F.col("lat"), F.col("lon"), 5).alias("g5")).first()
    assert row["g12"] == "dr5regw3pg6f" and row["g5"] == "dr5re"
    b = spark.createDataFrame([("dr5re",)], "g string").select(geohash_bounds(F.col("g")).alias("b")).first()["b"]
    assert b["south"] <= 40.71277496 <= b["north"] and b["west"] <= -74.00597306 <= b["east"]
    assert b["north"] - b["south"] == pytest.approx(180 / 2 ** 12)


def _hex_python(x, y, s):
    q, r = (math.sqrt(3) / 3 * x - y / 3) / s, (2 / 3 * y) / s
    z = -q - r
    rq, rr, rz = round(q), round(r), round(z)
    dq, dr, dz = abs(rq - q), abs(rr - r), abs(rz - z)
    if dq > dr and dq > dz:
        rq = -rr - rz
    elif dr > dz:
        rr = -rq - rz
    return rq, rr


def test_hex_cells(spark):
    pts = [(-72.51, -9.04), (-68.7, -8.3), (0.0, 0.0), (0.049, 0.031), (-70.03, -10.41)]
    df = spark.createDataFrame(pts, "x double, y double")
    q, r = hex_cell(F.col("x"), F.col("y"), 0.1)
    got = [(row["q"], row["r"]) for row in df.select(q.alias("q"), r.alias("r")).collect()]
    assert got == [_hex_python(x, y, 0.1) for x, y in pts]


def test_peel_cycles(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "d", 1.0),
                                   ("e", "a", 1.0)], "source string, target string, value double")
    got = sorted((r["source"], r["target"]) for r in Fw.peel_to_cycles(edges).collect())
    assert got == [("a", "b"), ("b", "c"), ("c", "a")]
    acyclic = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0)], "source string, target string, value double")
    assert Fw.peel_to_cycles(acyclic).count() == 0


def test_expand_tree_with_cycle(spark):
    nodes = spark.createDataFrame([("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "x")],
                                  "id string, parent string")
    got = {r["id"]: (r["depth"], r["path"]) for r in Fw.expand_tree(nodes, "r").collect()}
    assert got == {"r": (0, ["r"]), "a": (1, ["r", "a"]), "b": (2, ["r", "a", "b"]), "c": (3, ["r", "a", "b", "c"])}


def test_node_weights_self_loop(spark):
    edges = spark.createDataFrame([("a", "a", 2.0), ("a", "b", 3.0), ("b", "a", 0.0), ("b", "c", None)],
                                  "source string, target string, value double")
    got = {r["node"]: (r["weight_in"], r["weight_out"], r["total"]) for r in Fw.node_weights(edges).collect()}
    assert got == {"a": (2.0, 5.0, 7.0), "b": (3.0, 0.0, 3.0)}


def test_grace_states(spark):
    t = [dt.datetime(2026, 1, 1, h) for h in range(6)]
    checks = spark.createDataFrame([(1, "m", ts, f) for ts, f in zip(t, [True, True, True, False, True, True])],
                                   "rule_id long, municipality string, window_start timestamp, fired boolean")
    rules = spark.createDataFrame([(1, 7200)], "rule_id long, grace_seconds long")
    got = [r["state"] for r in Al.alert_states(checks, rules).orderBy("window_start").collect()]
    assert got == ["fired", "grace", "fired", "grace", "fired", "grace"]
    quiet = spark.createDataFrame([(1, "m", ts, f) for ts, f in zip(t, [True, False, False, False, True, False])],
                                  "rule_id long, municipality string, window_start timestamp, fired boolean")
    got = [r["state"] for r in Al.alert_states(quiet, rules).orderBy("window_start").collect()]
    assert got == ["fired", "grace", "ok", "ok", "fired", "grace"]


def test_municipalities_are_processed_apart(spark, monkeypatch):
    def group_size(pdf):
        return pdf.assign(state=str(len(pdf)))[["rule_id", "municipality", "window_start", "state"]]

    monkeypatch.setattr(Al, "_grace_states", group_size)
    checks = spark.createDataFrame([(1, town, dt.datetime(2026, 1, 1, h), True) for town in ("m", "n", None) for h in range(2)],
                                   "rule_id long, municipality string, window_start timestamp, fired boolean")
    rules = spark.createDataFrame([(1, 7200)], "rule_id long, grace_seconds long")
    assert [r["state"] for r in Al.alert_states(checks, rules).collect()] == ["2"] * 6


def test_alert_fired_rules(spark):
    df = spark.createDataFrame([(None, ">=", 0.0), (0.0, "not null", None), (5.0, "!=", 5.0), (None, "<", 1.0)],
                               "v double, op string, th double")
    got = [r["f"] for r in df.select(Al.fired(F.col("v"), F.col("op"), F.col("th")).alias("f")).collect()]
    assert got == [True, False, False, True]


def test_t_distribution_tail():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, abs=1e-6)
    assert t_two_sided_p(-1.0, 1) == pytest.approx(0.5, abs=1e-9)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_drop_repeats(spark):
    base = dt.datetime(2026, 3, 1)
    rows = [(1, "a", base, base), (2, "a", base, base + dt.timedelta(minutes=5)),
            (3, "a", base, base + dt.timedelta(minutes=12)), (4, "a", base, base + dt.timedelta(minutes=30)),
            (5, None, base, base), (6, None, base, base), (7, "b", None, base)]
    df = spark.createDataFrame(rows, "message_id long, id string, date timestamp, received_at timestamp")
    kept = sorted(r["message_id"] for r in drop_repeats(df, 600).collect())
    assert kept == [1, 4, 5, 6, 7]


def test_latest_per_sensor_prefers_latest_then_message(spark):
    d = dt.datetime(2026, 3, 1)
    rows = [("1", 10, d, "x"), ("1", 11, d, "y"), ("1", 12, d - dt.timedelta(days=1), "z"), ("2", 13, None, "w")]
    df = spark.createDataFrame(rows, "id string, message_id long, date timestamp, status string").withColumns(
        {"name": F.lit("n"), "municipality": F.lit("m"), "latitude": F.lit(1.0), "longitude": F.lit(2.0)})
    got = [(r["id"], r["message_id"], r["status"]) for r in latest_per_sensor(df).collect()]
    assert got == [("1", 11, "y")]


def test_status_paths_collapse_repeats(spark):
    d = dt.datetime(2026, 3, 1)
    seqs = {f"s{i}": ["N", "N", "A", "A", "N", "B"] for i in range(5)}
    seqs["t0"] = ["N", "B"]
    rows = [(k, s, d + dt.timedelta(minutes=j)) for k, ss in seqs.items() for j, s in enumerate(ss)]
    df = spark.createDataFrame(rows, "id string, status string, date timestamp")
    got = {tuple(r["path"]): r["sensors"] for r in status_paths(df, 3, 5).collect()}
    assert got == {("N",): 6, ("N", "A"): 5, ("N", "A", "N"): 5}


def test_export_csv_defuses_formulas(spark, tmp_path):
    from sensorlens.sources.files import export_csv
    # Cell texts made up for the test, including spreadsheet formula look-alikes.
    df = spark.createDataFrame([("=SUM(A1)", -5.0), ("  @cmd|x", 1.0), ("plain", 2.0), ("-7", 3.0)],
                               "name string, v double")
    export_csv(df, str(tmp_path / "out"), labels={"name": "=label"})
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert back.columns == ["'=label", "v"]
    got = sorted(r[0] for r in back.collect())
    assert got == sorted(["'=SUM(A1)", "'  @cmd\\|x", "plain", "-7"])


def test_json_export_turns_large_integers_to_text(spark, tmp_path):
    from sensorlens.sources.files import export_json
    df = spark.createDataFrame([(1, 2 ** 60), (2, 5)], "a long, b long")
    export_json(df, str(tmp_path / "j"))
    rows = [r.value for r in spark.read.text(str(tmp_path / "j")).collect()]
    assert any('"b":"1152921504606846976"' in r for r in rows) and any('"b":"5"' in r for r in rows)
    assert all('"a":1' in r or '"a":2' in r for r in rows)


def test_drop_repeats_matches_window_on_hot_and_disordered_groups(spark):
    import random as rnd_mod

    from sensorlens.operators.readings import _drop_repeats_by_window
    rnd = rnd_mod.Random(9)
    base = dt.datetime(2026, 3, 1)
    rows, mid = [], 0
    # A reading copied many times (a hot group), a few ordinary groups, and one group whose
    # message ids disagree with arrival order; all made up for the test.
    for key, copies in (("hot", 400), ("a", 3), ("b", 1), ("c", 6)):
        t = 0.0
        for _ in range(copies):
            mid += 1
            t += rnd.choice([5, 30, 200, 700, 1300])
            rows.append((mid, key, base, base + dt.timedelta(seconds=t)))
    rows.append((mid + 1, "d", base, base + dt.timedelta(seconds=900)))
    rows.append((mid + 2, "d", base, base + dt.timedelta(seconds=100)))
    rows.append((mid + 3, "d", base, base + dt.timedelta(seconds=650)))
    df = spark.createDataFrame(rows, "message_id long, id string, date timestamp, received_at timestamp")
    got = sorted(r["message_id"] for r in drop_repeats(df, 600).collect())
    exact = _drop_repeats_by_window(df, 600).filter("NOT _repeat")
    assert got == sorted(r["message_id"] for r in exact.collect())


def test_stored_paths_are_decoded(spark):
    from sensorlens.plans.spatial import decode_paths
    rows = [(1, "polyline", "_p~iF~ps|U_ulLnnqC_mqNvxq`@"), (2, "json", "[[-120.2, 38.5], [-120.95, 40.7]]"), (3, "polyline", ""), (4, "json", "[]"),
            (5, "polyline", "_p~"), (6, "polyline", "not a line"), (7, "json", "{"), (8, "other", "[[1, 2]]"), (9, "json", None), (10, None, "??"), (11, "polyline", "????")]
    got = decode_paths(spark.createDataFrame(rows, "k int, encoding string, path string"), ("k",)).orderBy("k", "vertex_no").collect()
    assert [(r.k, r.vertex_no, r.lat, r.lon) for r in got] == [
        (1, 0, 38.5, -120.2), (1, 1, 40.7, -120.95), (1, 2, 43.252, -126.453), (2, 0, 38.5, -120.2), (2, 1, 40.7, -120.95), (11, 0, 0.0, 0.0), (11, 1, 0.0, 0.0)]
