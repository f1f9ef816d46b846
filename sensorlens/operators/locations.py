"""Location tables normalised to longitude, latitude and altitude, with a reason for rows
that cannot be placed instead of a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.geo import geohash_bounds, parse_geodetic


def normalize_locations(df: DataFrame, lat: str | None = None, lon: str | None = None,
                        geodetic: str | None = None, geohash: str | None = None,
                        swap: bool = False, drop_missing: bool = False) -> DataFrame:
    """Add ``lon``, ``lat``, ``altitude_km`` and ``reason`` from two numeric columns, a
    'lat, lon[, altitude]' text column or a geohash column (its cell centre).

    ``swap`` exchanges the two axes (for sources that store longitude first). ``reason`` is
    'missing' when a coordinate is NULL and 'out_of_range' outside ±90 / ±180; other rows
    have NULL. With ``drop_missing`` rows without coordinates are removed.
    """
    if geodetic:
        g = parse_geodetic(F.col(geodetic))
        y, x, alt = g["lat"], g["lon"], g["altitude_km"]
    elif geohash:
        b = geohash_bounds(F.col(geohash))
        y, x, alt = (b["south"] + b["north"]) / 2, (b["west"] + b["east"]) / 2, F.lit(None).cast("double")
    elif lat and lon:
        y, x, alt = F.col(lat).cast("double"), F.col(lon).cast("double"), F.lit(None).cast("double")
    else:
        raise ValueError("give lat and lon, geodetic or geohash")
    if swap:
        x, y = y, x
    out = df.withColumns({"lon": x, "lat": y, "altitude_km": alt})
    reason = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "missing")
              .when(~F.col("lat").between(-90, 90) | ~F.col("lon").between(-180, 180), "out_of_range"))
    out = out.withColumn("reason", reason)
    return out.filter(F.col("reason").isNull() | (F.col("reason") != "missing")) if drop_missing else out
