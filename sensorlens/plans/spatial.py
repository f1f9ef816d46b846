"""Map queries: geohash cells, square and hexagon bins, zoom clusters, smoothed surfaces,
contours, region polygons and point features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.geo import geohash_bounds, geohash_encode, hex_cell, mercator_pixel, path_points
from sensorlens.operators.quantiles import quantiles
from sensorlens.operators.aggregates import join_on_keys
from sensorlens.operators.sensors import calibrate_metrics
from sensorlens.plans import common
from sensorlens.plans.pipelines import REGISTERED_SQL, STATUS_SQL
from sensorlens.sources.tables import read_table


def positioned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics rows with the registry position of the same reading's sensor row."""
    return calibrate_metrics(common.enriched(spark, data_dir)).select(
        "id", "pm2_5", "humidity", "temperature", "pressure", "date", "municipality", "latitude", "longitude")


def _valid_position(lat: str = "latitude", lon: str = "longitude"):
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(lat).between(-90, 90)
            & F.col(lon).between(-180, 180))


def geohash_rollup(spark: SparkSession, data_dir: str, precision: int = 5) -> DataFrame:
    """Status rows per geohash cell of the sensor position: readings and distinct sensors.

    Rows are first counted per (position, sensor) with a partial aggregate; the geohash is
    then encoded once per distinct position instead of once per reading.
    """
    rows = common.status(spark, data_dir).filter(_valid_position())
    per_point = rows.groupBy("latitude", "longitude", "id").agg(F.count(F.lit(1)).alias("_n"))
    cells = per_point.withColumn("geohash", geohash_encode(F.col("latitude"), F.col("longitude"), precision))
    return cells.groupBy("geohash").agg(F.sum("_n").alias("readings"), F.count_distinct("id").alias("sensors"))


def locate_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and bounding box of every geohash cell with readings."""
    cells = geohash_rollup(spark, data_dir).select("geohash").withColumn("_b", geohash_bounds(F.col("geohash")))
    return cells.select("geohash", ((F.col("_b.south") + F.col("_b.north")) / 2).alias("centre_lat"),
                        ((F.col("_b.west") + F.col("_b.east")) / 2).alias("centre_lon"),
                        "_b.south", "_b.north", "_b.west", "_b.east")


# Reference SQL (DuckDB dialect) for the coordinate check.
CLEAN_COORDINATES_SQL = """
SELECT id, longitude AS lon, latitude AS lat,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
       END AS reason
FROM sensor_registry
"""


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry positions as (lon, lat) with a reason for unusable rows instead of failing."""
    reg = common.registry(spark, data_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (F.when(lat.isNull() | lon.isNull(), "missing")
              .when(~lat.between(-90, 90) | ~lon.between(-180, 180), "out_of_range"))
    return reg.select("id", lon.alias("lon"), lat.alias("lat"), reason.alias("reason"))


POLYGON_SCHEMA = "type string, coordinates array<array<array<double>>>"


def path_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vertex of each region's outer boundary ring."""
    places = read_table(spark, data_dir, "place_codes").select(
        "iso_code", F.from_json("boundary", POLYGON_SCHEMA).alias("g"))
    ring = places.select("iso_code", F.posexplode(F.element_at("g.coordinates", 1)).alias("vertex_no", "p"))
    return ring.select("iso_code", F.col("vertex_no").cast("int"), F.element_at("p", 1).alias("lon"),
                       F.element_at("p", 2).alias("lat"))


def decode_paths(paths: DataFrame, keys: tuple[str, ...] = ("iso_code",)) -> DataFrame:
    """One row per vertex of stored paths (``keys``, encoding, path): encoding, keys, vertex_no, lon, lat."""
    vertices = paths.select("encoding", *keys, F.posexplode(path_points(F.col("path"), F.col("encoding"))).alias("vertex_no", "p"))
    return vertices.select("encoding", *keys, F.col("vertex_no").cast("int").alias("vertex_no"), "p.lon", "p.lat")


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON point feature per sensor position with readings and mean wifi."""
    rows = common.status(spark, data_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = rows.groupBy(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("wifi").alias("avg_wifi"))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.round("lon", 10), F.round("lat", 10)).alias("coordinates")).alias("geometry"),
        F.struct("readings", "avg_wifi").alias("properties")))
    return pts.withColumn("feature", feature)


def _grid_cells(spark: SparkSession, data_dir: str, size: float = 0.1) -> DataFrame:
    rows = positioned_metrics(spark, data_dir).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.withColumns({"cell_x": F.floor(F.col("longitude") / size).cast("bigint"),
                             "cell_y": F.floor(F.col("latitude") / size).cast("bigint")})


def grid_bins(spark: SparkSession, data_dir: str, size: float = 0.1) -> DataFrame:
    """PM2.5 statistics per square cell: count, sum, mean, median, p95 and max."""
    cells = _grid_cells(spark, data_dir, size)
    pm = F.col("pm2_5")
    stats = cells.groupBy("cell_x", "cell_y").agg(F.count(pm).alias("count"), F.sum(pm).alias("sum"),
                                                  F.avg(pm).alias("mean"), F.max(pm).alias("max"))
    qs = quantiles(cells, ["cell_x", "cell_y"], "pm2_5", {"median": 0.5, "p95": 0.95})
    out = join_on_keys(stats, qs, ["cell_x", "cell_y"], "left")
    return out.select("cell_x", "cell_y", "count", "sum", "mean", "median", "p95", "max")


def hex_bins(spark: SparkSession, data_dir: str, size: float = 0.1) -> DataFrame:
    """PM2.5 count, mean and max per pointy-top hexagon of side ``size`` degrees."""
    rows = positioned_metrics(spark, data_dir).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    q, r = hex_cell(F.col("longitude"), F.col("latitude"), size)
    pm = F.col("pm2_5")
    return rows.groupBy(q.alias("q"), r.alias("r")).agg(F.count(pm).alias("count"), F.avg(pm).alias("mean"),
                                                        F.max(pm).alias("max"))


def cluster_points(spark: SparkSession, data_dir: str, zooms: tuple[int, ...] = (4, 6, 8),
                   radius: int = 60) -> DataFrame:
    """Wifi statistics per zoom level and clustering cell of ``radius`` Web Mercator pixels.

    Readings are aggregated once, into the cells of the deepest zoom level. Each level up halves the
    pixels of a map, so every coarser cell is made of whole finer ones, whose sums are added.
    """
    rows = common.status(spark, data_dir).filter(
        F.col("latitude").between(-85.05, 85.05) & F.col("longitude").isNotNull())
    deepest = max(zooms)
    px, py = mercator_pixel(F.col("longitude"), F.col("latitude"), F.lit(deepest))
    w = F.col("wifi").cast("bigint")
    finest = rows.groupBy(F.floor(px / radius).alias("x"), F.floor(py / radius).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("total"), F.sum((w * w).cast("decimal(20,0)")).alias("squares"))
    levels = finest.select("*", F.explode(F.array(*map(F.lit, zooms))).alias("zoom"))
    up = F.pow(F.lit(2.0), F.lit(deepest) - F.col("zoom"))
    cells = levels.groupBy(F.col("zoom").cast("int").alias("zoom"), F.floor(F.col("x") / up).alias("cx"), F.floor(F.col("y") / up).alias("cy")) \
        .agg(F.sum("n").alias("count"), F.sum("total").alias("sum_wifi"), F.sum("squares").alias("squares"))
    mean = F.col("sum_wifi") / F.col("count")
    spread = (F.col("count") * F.col("squares") - F.col("sum_wifi").cast("decimal(20,0)") * F.col("sum_wifi")).cast("double")  # exact until here
    variance = spread / F.col("count") / F.col("count")
    return cells.select("zoom", "cx", "cy", "count", "sum_wifi", mean.alias("mean_wifi"), variance.alias("var_wifi"), F.sqrt(variance).alias("std_wifi"))


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and sums of each non-empty cell spread over its 3 × 3 neighbourhood."""
    cells = grid_bins(spark, data_dir).filter(F.col("count") > 0)
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = cells.select("cell_x", "cell_y", "count", "sum", F.explode(offsets).alias("o"))
    moved = spread.select((F.col("cell_x") + F.col("o.i")).alias("cell_x"),
                          (F.col("cell_y") + F.col("o.j")).alias("cell_y"), "count", "sum")
    out = moved.groupBy("cell_x", "cell_y").agg(F.sum("count").alias("smoothed_count"),
                                                F.sum("sum").alias("_sum"))
    return out.select("cell_x", "cell_y", "smoothed_count",
                      (F.col("_sum") / F.col("smoothed_count")).alias("smoothed_mean"))


def contour_cells(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = (12.0, 35.5)
                  ) -> DataFrame:
    """Threshold band of every cell mean and whether an edge neighbour lies across a threshold."""
    cells = grid_bins(spark, data_dir).filter(F.col("mean").isNotNull()).select("cell_x", "cell_y", "mean")
    names = [f"crosses_{str(t).replace('.', '_').removesuffix('_0')}" for t in thresholds]
    band = sum((F.col("mean") >= t).cast("int") for t in thresholds)
    sides = cells.select("cell_x", "cell_y", "mean", band.alias("band"),
                         *[(F.col("mean") >= t).alias(f"_s{k}") for k, t in enumerate(thresholds)])
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    nbr = sides.select(F.explode(offsets).alias("o"), "cell_x", "cell_y",
                       *[f"_s{k}" for k in range(len(thresholds))]).select(
        (F.col("cell_x") + F.col("o.i")).alias("cell_x"), (F.col("cell_y") + F.col("o.j")).alias("cell_y"),
        *[F.col(f"_s{k}").alias(f"_n{k}") for k in range(len(thresholds))])
    joined = sides.join(nbr, ["cell_x", "cell_y"], "left")
    agg = joined.groupBy("cell_x", "cell_y", "mean", "band").agg(*[
        F.coalesce(F.max((F.col(f"_s{k}") != F.col(f"_n{k}")).cast("int")), F.lit(0)).alias(f"_c{k}")
        for k in range(len(thresholds))])
    return agg.select("cell_x", "cell_y", "mean", F.col("band").cast("int"),
                      *[(F.col(f"_c{k}") == 1).alias(names[k]) for k in range(len(thresholds))])


# Reference SQL (DuckDB dialect) for the square-cell statistics.
GRID_BINS_SQL = f"""
WITH m AS (
  SELECT CASE WHEN pm2_5 = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(pm2_5 AS VARCHAR) AS DECIMAL(30, 10)) * 0.5 - 0.66, 2) AS DOUBLE) END AS pm2_5,
         latitude, longitude
  FROM ({REGISTERED_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT CAST(floor(longitude / 0.1) AS BIGINT) AS cell_x, CAST(floor(latitude / 0.1) AS BIGINT) AS cell_y,
       count(pm2_5) AS count, sum(pm2_5) AS sum, avg(pm2_5) AS mean, quantile_cont(pm2_5, 0.5) AS median,
       quantile_cont(pm2_5, 0.95) AS p95, max(pm2_5) AS max
FROM m GROUP BY 1, 2
"""

_POSITIONED_PM = f"""
SELECT CASE WHEN pm2_5 = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(pm2_5 AS VARCHAR) AS DECIMAL(30, 10)) * 0.5 - 0.66, 2) AS DOUBLE) END AS pm2_5,
       latitude, longitude
FROM ({REGISTERED_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

HEX_BINS_SQL = f"""
WITH p AS (SELECT pm2_5, (sqrt(3) / 3 * longitude - latitude / 3) / 0.1 AS q, (2.0 / 3 * latitude) / 0.1 AS r FROM ({_POSITIONED_PM})),
c AS (SELECT pm2_5, q, r, -q - r AS s, round(q) AS rq, round(r) AS rr, round(-q - r) AS rs FROM p),
d AS (SELECT *, abs(rq - q) AS dq, abs(rr - r) AS dr, abs(rs - s) AS ds FROM c),
h AS (SELECT pm2_5,
             CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS q,
             CAST(CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS r FROM d)
SELECT q, r, count(pm2_5) AS count, avg(pm2_5) AS mean, max(pm2_5) AS max FROM h GROUP BY q, r
"""

CLUSTER_POINTS_SQL = f"""
WITH s AS (SELECT * FROM ({STATUS_SQL}) WHERE latitude BETWEEN -85.05 AND 85.05 AND longitude IS NOT NULL),
z AS (SELECT s.*, zoom FROM s, (VALUES (4), (6), (8)) t(zoom)),
p AS (SELECT zoom, wifi, (longitude + 180) / 360 * 256 * pow(2, zoom) AS px,
             (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 256 * pow(2, zoom) AS py FROM z)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(px / 60) AS BIGINT) AS cx, CAST(floor(py / 60) AS BIGINT) AS cy,
       count(*) AS count, CAST(sum(wifi) AS BIGINT) AS sum_wifi, avg(wifi) AS mean_wifi, var_pop(wifi) AS var_wifi,
       stddev_pop(wifi) AS std_wifi
FROM p GROUP BY 1, 2, 3
"""

DENSITY_SURFACE_SQL = f"""
WITH g AS (SELECT * FROM ({GRID_BINS_SQL}) WHERE count > 0),
o AS (SELECT g.cell_x + i AS cell_x, g.cell_y + j AS cell_y, g.count, g.sum
      FROM g, (VALUES (-1), (0), (1)) a(i), (VALUES (-1), (0), (1)) b(j))
SELECT cell_x, cell_y, sum(count) AS smoothed_count, sum(sum) / sum(count) AS smoothed_mean FROM o GROUP BY 1, 2
"""

CONTOUR_CELLS_SQL = f"""
WITH g AS (SELECT cell_x, cell_y, mean FROM ({GRID_BINS_SQL}) WHERE mean IS NOT NULL)
SELECT g.cell_x, g.cell_y, g.mean, CAST((g.mean >= 12)::INT + (g.mean >= 35.5)::INT AS INTEGER) AS band,
       COALESCE(bool_or((g.mean >= 12) <> (n.mean >= 12)), false) AS crosses_12,
       COALESCE(bool_or((g.mean >= 35.5) <> (n.mean >= 35.5)), false) AS crosses_35_5
FROM g LEFT JOIN g n ON (abs(n.cell_x - g.cell_x) = 1 AND n.cell_y = g.cell_y)
                     OR (abs(n.cell_y - g.cell_y) = 1 AND n.cell_x = g.cell_x)
GROUP BY g.cell_x, g.cell_y, g.mean
"""

PATH_VERTICES_SQL = """
WITH r AS (SELECT iso_code, CAST(json_extract(boundary, '$.coordinates[0]') AS DOUBLE[][]) AS ring FROM place_codes)
SELECT iso_code, CAST(generate_subscripts(ring, 1) - 1 AS INTEGER) AS vertex_no, unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
FROM r
"""

# Geohash cells of sensor positions (precision 5: 13 longitude and 12 latitude bits,
# interleaved from the longitude side) from integer cell indices.
_GEOHASH_CELLS = f"""
WITH s AS (SELECT id, latitude, longitude FROM ({STATUS_SQL})
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
i AS (SELECT id, CAST(least(floor((longitude + 180) / 360 * 8192), 8191) AS BIGINT) AS xi,
             CAST(least(floor((latitude + 90) / 180 * 4096), 4095) AS BIGINT) AS yi FROM s),
c AS (SELECT id, xi, yi, list_sum([((xi >> (12 - k)) & 1) << (24 - 2 * k) for k in range(13)])
                          + list_sum([((yi >> (11 - k)) & 1) << (23 - 2 * k) for k in range(12)]) AS code FROM i)
SELECT id, xi, yi,
       list_aggregate([substring('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> (5 * (4 - k))) & 31) + 1 AS INTEGER), 1)
                       for k in range(5)], 'string_agg', '') AS geohash
FROM c
"""

GEOHASH_ROLLUP_SQL = f"""
SELECT geohash, count(*) AS readings, count(DISTINCT id) AS sensors FROM ({_GEOHASH_CELLS}) GROUP BY geohash
"""

LOCATE_GEOHASHES_SQL = f"""
WITH g AS (SELECT DISTINCT geohash, xi, yi FROM ({_GEOHASH_CELLS})),
b AS (SELECT geohash, -90 + yi * 180 / 4096 AS south, -90 + (yi + 1) * 180 / 4096 AS north,
             -180 + xi * 360 / 8192 AS west, -180 + (xi + 1) * 360 / 8192 AS east FROM g)
SELECT geohash, (south + north) / 2 AS centre_lat, (west + east) / 2 AS centre_lon, south, north, west, east FROM b
"""

POINT_FEATURES_SQL = f"""
WITH p AS (SELECT longitude AS lon, latitude AS lat, count(*) AS readings, avg(wifi) AS avg_wifi
           FROM ({STATUS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2)
SELECT lon, lat, readings, avg_wifi,
       CAST(json_object('type', 'Feature',
                        'geometry', json_object('type', 'Point', 'coordinates', [round(lon, 10), round(lat, 10)]),
                        'properties', json_object('readings', readings, 'avg_wifi', avg_wifi)) AS VARCHAR) AS feature
FROM p
"""
