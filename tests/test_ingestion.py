"""Decoding raw messages, history lines and poll envelopes, checked against a plain-Python
decoder written from the field rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlens.sources.history import load_history_csv
from sensorlens.sources.topic import parse_messages

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def _iso(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=UTC)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def python_decode(value):
    """Plain-Python decoding of one message body; None when it is not a JSON object."""
    try:
        obj = json.loads(value, parse_float=float) if value is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    g = obj.get
    rid = g("id")
    out = {"id": rid if isinstance(rid, str) else (str(rid) if _is_num(rid) else None)}
    for k in ("pm2_5", "temperature", "pressure"):
        out[k] = float(g(k)) if _is_num(g(k)) else None
    for k in ("humidity", "rssi", "channel_status", "confidence"):
        out[k] = g(k) if _is_int(g(k)) else None
    ls = g("last_seen")
    out["last_seen"] = dt.datetime.fromtimestamp(ls, UTC) if _is_int(ls) else None
    d = g("date")
    out["date"] = _iso(d) if isinstance(d, str) else (dt.datetime.fromtimestamp(d, UTC) if _is_int(d) else None)
    return out


def _as_utc(t):
    return None if t is None else t.replace(tzinfo=UTC)


def test_parse_matches_python_decoder_on_made_up_rows(spark):
    # Message bodies made up for the test, covering the dirty cases of the topic.
    bodies = [
        '{"id":"23176","pm2_5":7.47,"humidity":69,"temperature":93.2,"pressure":1026.136,'
        '"last_seen":1772326551,"rssi":-51,"channel_status":0,"confidence":92,"date":"2026-03-01T00:55:54Z"}',
        '{"id":" 13579 ","pm2_5":"5.6","humidity":65.5,"date":"2026-02-28T22:37:52-05:00"}',
        '{"id":62449,"pm2_5":0,"temperature":0,"date":1772532053,"fw":"7.02-b"}',
        '{"id":null,"date":"2026-02-30T00:00:00Z","diag":"' + "X" * 3000 + '"}',
        '{"date":"2026-03-22 14:18:22.125"}', '{"date":"22/03/2026 14:18"}', '{}',
        '[{"id":"1"}]', "", None, '{"id":"1","pm2_5":3.1,"hum', '"text"', "17", "null",
        '{"pm2_5":"NaN","pressure":1e3,"confidence":100}',
    ]
    raw = spark.createDataFrame(list(enumerate(bodies)), "message_id long, value string")
    parsed = parse_messages(raw)
    got = {r["message_id"]: r.asDict() for r in parsed.readings.collect()}
    quarantined = {r["message_id"] for r in parsed.quarantine.collect()}
    for i, body in enumerate(bodies):
        want = python_decode(body)
        if want is None:
            assert i in quarantined and i not in got, body
            continue
        row = got[i]
        for k, v in want.items():
            actual = _as_utc(row[k]) if k in ("date", "last_seen") else row[k]
            assert actual == v, (body, k, actual, v)


def test_parse_matches_python_decoder_on_stored_topic(spark, small_dir):
    path = os.path.join(small_dir, "sensor_messages.parquet")
    table = pq.read_table(path, columns=["message_id", "value"]).to_pylist()
    raw = spark.read.parquet(path)
    parsed = parse_messages(raw.select("message_id", "value"))
    got = {r["message_id"]: r.asDict() for r in parsed.readings.collect()}
    quarantined = {r["message_id"] for r in parsed.quarantine.collect()}
    assert len(got) + len(quarantined) == len(table)
    for rec in table:
        want = python_decode(rec["value"])
        if want is None:
            assert rec["message_id"] in quarantined
            continue
        row = got[rec["message_id"]]
        for k, v in want.items():
            actual = _as_utc(row[k]) if k in ("date", "last_seen") else row[k]
            assert actual == v, (rec["value"], k, actual, v)


@pytest.mark.parametrize("text, expected", [
    (" 7.2 ", 7.2), ("12,5", 12.0), ("-1", -1.0), ("NA", None), ("", None), (None, None),
    ("3.14159", 3.14), ("1.005", 1.01), ("2e1x", 20.0), (".5", 0.5), ("abc1", None),
])
def test_history_pm25_leading_number(spark, text, expected):
    df = spark.createDataFrame([("Vila", text, "2017-01-01 00:00:00")], "municipio string, pm2_5 string, date string")
    assert load_history_csv(df).first()["pm2_5"] == expected


@pytest.mark.parametrize("text, ok", [
    ("2017-01-01 06:40:00", True), ("01/02/2017 06:40", False), ("2017-02-30 00:00:00", False),
    ("", False), ("2017-01-01T06:40:00", False),
])
def test_history_dates(spark, text, ok):
    df = spark.createDataFrame([("Vila", "1", text)], "municipio string, pm2_5 string, date string")
    got = load_history_csv(df).first()["date"]
    assert (got is not None) == ok


def test_read_history_csv(spark, tmp_path):
    from sensorlens.sources.history import read_history_csv
    # History lines made up for the test, with a padded name and a comma decimal.
    (tmp_path / "h.csv").write_text('municipio,pm2_5,date\n"Vila Açaí ",7.2,2017-01-01 06:40:00\nOutra,"12,5",x\n',
                                     encoding="utf-8")
    rows = load_history_csv(read_history_csv(spark, str(tmp_path / "h.csv"))).collect()
    assert [(r["municipality"], r["pm2_5"]) for r in rows] == [("Vila Açaí ", 7.2), ("Outra", 12.0)]
    assert rows[1]["date"] is None


def test_bodies_that_are_not_exactly_one_object(spark):
    # Deliberately odd bodies, made up for this test.
    bodies = ['{"id":"6"} trailing', '{"id":"6"} {"id":"7"}', '{"id":"6"},{"id":"7"}', "{'id':'6'}", "", None, "[1]", '{"id":']
    good = ['{"id":true}', '{"id":{"a":1}}', '{"id":[1]}', '{"id":13579,"humidity":"x"}', '{"id":"9","date":"2026-03-01T10:00:00.1234567891Z"}', "{}"]
    raw = spark.createDataFrame(list(enumerate(bodies + good)), "message_id long, value string")
    parsed = parse_messages(raw)
    assert {r.message_id for r in parsed.quarantine.collect()} == set(range(len(bodies)))
    rows = sorted(parsed.readings.collect(), key=lambda r: r.message_id)
    assert [r.id for r in rows] == [None, None, None, "13579", "9", None]
    assert rows[4].date.microsecond == 123456


def test_extreme_readings_do_not_stop_a_job(spark):
    from sensorlens.functions import readings
    row = spark.createDataFrame([(1e25, 2147483600, " 1234567890123456789 ", "9" * 30)], "pm double, rssi int, id string, long_id string").select(
        readings.calibrate_pm25(F.col("pm")), readings.wifi_strength(F.col("rssi")), readings.integer_id(F.col("id")), readings.integer_id(F.col("long_id"))).first()
    assert tuple(row) == (5e24, 2147483647, 1234567890123456789, None)


def test_only_strict_json_counts_and_ids_keep_their_digits(spark):
    bodies = [('{"id": 6.50}', "6.50"), ('{"id": 1e5, "pm2_5": 2}', "1e5"), ('{"x": {"id": 7}, "id" : 8}', "8"), ('{"id": " 9 "}', " 9 "),
              ('{"id": true}', None), ('{"id": [1]}', None), ('{"id": null}', None), ('{"pm2_5": NaN}', "bad"), ('{"pm2_5": -Infinity}', "bad"),
              ('{"id": "NaN"}', "NaN"), ('{"id": 12345678901234567890123}', "12345678901234567890123")]
    raw = spark.createDataFrame([(n, body) for n, (body, _) in enumerate(bodies)], "message_id long, value string")
    parsed = parse_messages(raw)
    assert {r.message_id: r.id for r in parsed.readings.collect()} == {n: want for n, (_, want) in enumerate(bodies) if want != "bad"}
    assert sorted(r.message_id for r in parsed.quarantine.collect()) == [7, 8]


def test_a_body_is_decoded_once(spark, capsys):
    # Deliberately broken bodies, made up for this test.
    bodies = ['{"id":[1,u],"date":1}', '{"id":{"a":[1,{"id":3t}]}}', '{"id":"1","date":{"a":}}', '{"id":"1","date":5}']
    raw = spark.createDataFrame(list(enumerate(bodies)), "message_id long, value string")
    parsed = parse_messages(raw)
    assert sorted(r.message_id for r in parsed.quarantine.collect()) == [0, 1, 2]
    assert [(r.id, r.date.second) for r in parsed.readings.collect()] == [("1", 5)]
    capsys.readouterr()
    parsed.readings.explain()
    assert capsys.readouterr().out.count("from_json(") == 2  # the second only where an id or a date is missing
