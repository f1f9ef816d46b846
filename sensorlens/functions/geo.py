"""Geospatial column expressions: geohash encoding and decoding, hexagon and Web Mercator
cells. All are SQL higher-order or arithmetic expressions evaluated in the JVM."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash_encode(lat: Column, lon: Column, precision: int = 12) -> Column:
    """Standard geohash of a point: bits alternate longitude then latitude, each halving its
    interval (1 when the value lies in the upper half), five bits per character."""
    bits = 5 * precision
    code = F.aggregate(
        F.sequence(F.lit(0), F.lit(bits - 1)),
        F.struct(F.lit(-180.0).alias("x0"), F.lit(180.0).alias("x1"), F.lit(-90.0).alias("y0"),
                 F.lit(90.0).alias("y1"), F.lit(0).cast("bigint").alias("c")),
        lambda acc, i: F.when(
            i % 2 == 0,
            F.when(lon >= (acc["x0"] + acc["x1"]) / 2, F.struct(
                ((acc["x0"] + acc["x1"]) / 2).alias("x0"), acc["x1"].alias("x1"), acc["y0"].alias("y0"),
                acc["y1"].alias("y1"), (acc["c"] * 2 + 1).alias("c"))).otherwise(F.struct(
                acc["x0"].alias("x0"), ((acc["x0"] + acc["x1"]) / 2).alias("x1"), acc["y0"].alias("y0"),
                acc["y1"].alias("y1"), (acc["c"] * 2).alias("c"))),
        ).otherwise(
            F.when(lat >= (acc["y0"] + acc["y1"]) / 2, F.struct(
                acc["x0"].alias("x0"), acc["x1"].alias("x1"), ((acc["y0"] + acc["y1"]) / 2).alias("y0"),
                acc["y1"].alias("y1"), (acc["c"] * 2 + 1).alias("c"))).otherwise(F.struct(
                acc["x0"].alias("x0"), acc["x1"].alias("x1"), acc["y0"].alias("y0"),
                ((acc["y0"] + acc["y1"]) / 2).alias("y1"), (acc["c"] * 2).alias("c")))),
    )["c"]
    chars = [F.substr(F.lit(GEOHASH_ALPHABET),
                      (F.shiftright(code, 5 * (precision - 1 - k)).bitwiseAND(31) + 1).cast("int"), F.lit(1))
             for k in range(precision)]
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))


def _digit(text: Column, i: Column) -> Column:
    # Value (0-31) of the character holding bit ``i`` of a geohash.
    return F.instr(F.lit(GEOHASH_ALPHABET), F.substr(text, (F.floor(i / 5) + 1).cast("int"), F.lit(1))) - 1


def _bit(text: Column, i: Column) -> Column:
    # Bit ``i`` of a geohash, counting from the first character's most significant bit.
    return F.pmod(F.floor(_digit(text, i) / F.pow(F.lit(2), 4 - i % 5)), F.lit(2))


def geohash_bounds(geohash: Column) -> Column:
    """Cell of a geohash as a struct (south, north, west, east); NULL for invalid text."""
    text = F.lower(geohash)
    n = F.length(text) * 5
    cell = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.struct(F.lit(-90.0).alias("south"), F.lit(90.0).alias("north"), F.lit(-180.0).alias("west"),
                 F.lit(180.0).alias("east")),
        lambda acc, i: F.when(
            i % 2 == 0,
            F.when(_bit(text, i) == 1, F.struct(
                acc["south"].alias("south"), acc["north"].alias("north"),
                ((acc["west"] + acc["east"]) / 2).alias("west"), acc["east"].alias("east"))).otherwise(F.struct(
                acc["south"].alias("south"), acc["north"].alias("north"), acc["west"].alias("west"),
                ((acc["west"] + acc["east"]) / 2).alias("east"))),
        ).otherwise(
            F.when(_bit(text, i) == 1, F.struct(
                ((acc["south"] + acc["north"]) / 2).alias("south"), acc["north"].alias("north"),
                acc["west"].alias("west"), acc["east"].alias("east"))).otherwise(F.struct(
                acc["south"].alias("south"), ((acc["south"] + acc["north"]) / 2).alias("north"),
                acc["west"].alias("west"), acc["east"].alias("east")))),
    )
    valid = F.regexp_like(text, F.lit("^[" + GEOHASH_ALPHABET + "]+$"))
    return F.when(valid, cell)


def hex_cell(lon: Column, lat: Column, size: float) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of side ``size`` holding (lon, lat), by cube
    rounding: the component with the largest rounding change is recomputed from the others."""
    q = (math.sqrt(3) / 3 * lon - lat / 3) / size
    r = (2.0 / 3 * lat) / size
    s = -q - r
    rq, rr, rs = F.round(q, 0), F.round(r, 0), F.round(s, 0)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    out_q = F.when(fix_q, -rr - rs).otherwise(rq)
    out_r = F.when(fix_r, -rq - rs).otherwise(rr)
    return out_q.cast("bigint"), out_r.cast("bigint")


def mercator_pixel(lon: Column, lat: Column, zoom: Column) -> tuple[Column, Column]:
    """Web Mercator pixel coordinates of a point at a zoom level (256-pixel tiles)."""
    scale = F.pow(F.lit(2.0), zoom) * 256
    phi = F.radians(lat)
    px = (lon + 180) / 360 * scale
    py = (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2 * scale
    return px, py


# Altitude text: a number followed by a unit (kilometres or metres), as in '5.5km' or '12m'.
ALTITUDE_TEXT = r"^\s*([+-]?\d+(\.\d+)?)\s*(km|m)?\s*$"


def altitude_km(text: Column) -> Column:
    """Altitude text to kilometres ('5.5km' -> 5.5, '12m' -> 0.012, bare numbers are km)."""
    number = F.regexp_extract(text, ALTITUDE_TEXT, 1)
    unit = F.regexp_extract(text, ALTITUDE_TEXT, 3)
    value = F.when(number != "", number.try_cast("double"))
    return F.when(unit == "m", value / 1000).otherwise(value)


def parse_geodetic(text: Column) -> Column:
    """'lat, lon[, altitude]' text to a struct (lat, lon, altitude_km); NULL fields when the
    text does not hold two numbers."""
    parts = F.split(F.trim(text), r"\s*,\s*")
    lat = F.element_at(parts, 1).try_cast("double")
    lon = F.when(F.size(parts) >= 2, F.element_at(parts, 2)).try_cast("double")
    alt = F.when(F.size(parts) >= 3, altitude_km(F.element_at(parts, 3)))
    return F.struct(lat.alias("lat"), lon.alias("lon"), alt.alias("altitude_km"))


def _decode_polyline(encoded: str | None, precision: int = 5) -> list | None:
    if encoded is None:
        return None
    points, index, lat, lon, factor = [], 0, 0, 0, 10 ** precision
    while index < len(encoded):
        deltas = []
        for _ in range(2):
            shift, result = 0, 0
            while True:
                if index >= len(encoded):
                    return None
                b = ord(encoded[index]) - 63
                index += 1
                result |= (b & 0x1F) << shift
                shift += 5
                if b < 0x20:
                    break
            deltas.append(~(result >> 1) if result & 1 else result >> 1)
        lat += deltas[0]
        lon += deltas[1]
        points.append([lon / factor, lat / factor])
    return points


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _polyline_udf(encoded: pd.Series) -> pd.Series:
    return encoded.map(_decode_polyline)


def decode_polyline(encoded: Column) -> Column:
    """Encoded polyline text (precision 5) to an array of [lon, lat] positions; malformed
    text gives NULL. Runs as an Arrow-batched pandas UDF (a small per-row helper)."""
    return _polyline_udf(encoded)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])))
def polyline_points(lines: pd.Series) -> pd.Series:
    """Vertices of encoded polylines with 5 decimal places. NULL stays NULL, and text that is cut
    off or no polyline gives NULL as well.

    Every character holds five bits of a number, lowest first, and a sixth that tells whether more
    follow. Numbers are differences from the vertex before, with the sign in the lowest bit.
    """
    def points(line: str | None) -> list[dict] | None:
        if line is None:
            return None
        codes = np.array([ord(c) - 63 for c in line], dtype=np.int64)
        ends = np.flatnonzero(codes < 32)
        if len(codes) and (codes.min() < 0 or codes.max() > 63 or codes[-1] >= 32) or len(ends) % 2:
            return None
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
        place = np.arange(len(codes)) - np.repeat(starts, ends - starts + 1)
        numbers = np.add.reduceat((codes & 31) << np.minimum(5 * place, 58), starts) if len(ends) else codes
        steps = np.where(numbers & 1, ~(numbers >> 1), numbers >> 1).reshape(-1, 2)
        return [{"lat": lat / 1e5, "lon": lon / 1e5} for lat, lon in np.cumsum(steps, axis=0).tolist()]

    return lines.map(points, na_action=None)


def path_points(path: Column, encoding: Column) -> Column:
    """Vertices (lat, lon) of a path stored as ``polyline`` or as ``json``, an array of [lon, lat]
    pairs. Other encodings give NULL."""
    pairs = F.from_json(F.when(encoding == "json", path), "array<array<double>>")
    return F.when(encoding == "json", F.transform(pairs, lambda p: F.struct(F.get(p, F.lit(1)).alias("lat"), F.get(p, F.lit(0)).alias("lon")))) \
        .when(encoding == "polyline", polyline_points(F.when(encoding == "polyline", path)))
