"""The nearest neighbours of every household, over cells that follow the density of homes.

Places lie on the unit sphere in three dimensions, so neither poles nor the 180th
meridian need special care. Space is cut into cubes of side 2 / 2^level. The finest cube around
a place that holds enough others bounds the distance to its neighbours; every closer household then lies in
one of the cubes that a ball of this radius touches.

All joins are between tables that grow with the households. They ask for merge joins, since Spark would judge
such repetitive rows by their compressed size and broadcast tables many times larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autostar.functions.columns import parse_date_lenient
from autostar.operators.keys import join_per_key, one_per_grain
from autostar.sources.storage import new_work_path

EARTH_KM = 6371.0
LEVELS = 20  # the finest cubes are about 12 metres wide
AXES = ("x", "y", "z")


def household_places(source: DataFrame) -> DataFrame:
    """Where each household was seen last: ``household_id``, ``latitude``, ``longitude``."""
    valid = "household_id is not null and latitude between -90 and 90 and longitude between -180 and 180"
    rows = source.where(valid).select("household_id", "latitude", "longitude", parse_date_lenient("last_seen_date").alias("seen"))
    newest = [F.col("seen").desc_nulls_last(), F.col("latitude"), F.col("longitude")]
    # Minus zero is the same place as zero.
    place = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")]
    return one_per_grain(rows, ("household_id",), newest).select("household_id", *place)


def _distance(a: str, b: str) -> Column:
    """Kilometres between two places over the surface."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    north = F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2))
    east = F.pow(F.sin(F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), north + F.cos(lat_a) * F.cos(lat_b) * east)))


def _cell(level: Column, *corner: Column) -> Column:
    return F.struct(level.alias("level"), *[F.floor((c + 1) * F.pow(F.lit(2.0), level - 1)).alias(n) for c, n in zip(corner, AXES)])


def nearest_households(source: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other households of each, or all others if there are fewer.

    Returns ``household_id``, ``neighbour_rank``, ``neighbour_id`` and ``distance_km``; equal distances rank by id. Rows
    without an id or a valid place are left out. However many households share a place, only the first few of them can
    be anyone's neighbours, so the search runs over places.
    """
    spark = source.sparkSession
    stored = new_work_path(spark, "household-places")
    household_places(source).write.parquet(stored)
    homes = spark.read.parquet(stored)

    first = Window.partitionBy("latitude", "longitude").orderBy("household_id")
    few = homes.withColumn("n", F.row_number().over(first)).where(F.col("n") <= count + 1)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = few.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list("household_id")).alias("ids"))
    places = places.select("latitude", "longitude", "ids", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    path = new_work_path(spark, "places")
    places.write.parquet(path)
    places = spark.read.parquet(path)

    # The finest cube around each place that holds enough households; the coarsest, if none does.
    levels = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    cells = levels.select("latitude", "longitude", *AXES, _cell(F.col("level"), *map(F.col, AXES)).alias("cell"), F.size("ids").alias("n"))
    full = cells.groupBy("cell").agg(F.sum("n").alias("held")).where((F.col("held") > count) | (F.col("cell.level") == 0))
    own = join_per_key(cells, full.hint("merge"), "cell").groupBy("latitude", "longitude", *AXES).agg(F.max("cell").alias("cell"))

    # Enough households lie no farther than the cube's diagonal. Looking into that cube brings the bound close to the truth.
    inside = own.alias("a").join(cells.select("cell", "latitude", "longitude", "n").alias("b").hint("merge"), F.col("a.cell") == F.col("b.cell"))
    inside = inside.select("a.*", "b.n", _distance("a", "b").alias("km"))
    nearer = Window.partitionBy("latitude", "longitude").orderBy("km").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.min(F.when(F.col("held") > count, F.col("km"))).alias("km")
    bounds = inside.withColumn("held", F.sum("n").over(nearer)).groupBy("latitude", "longitude", *AXES).agg(reach)
    chord = F.when(F.col("km").isNull(), F.lit(2.0)).otherwise(2 * F.sin(F.least(F.col("km") / (2 * EARTH_KM), F.lit(1.5707963267948966))))
    bounds = bounds.withColumn("radius", chord * (1 + 1e-9) + 1e-12)
    # Cubes about as wide as the radius, so that the ball touches a few of them.
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(1 - F.log2("radius")))).cast("int")
    touched = bounds.withColumn("level", level)
    for axis in AXES:
        side = F.pow(F.lit(2.0), F.col("level") - 1)
        edge = lambda c: F.floor((c + 1) * side)
        touched = touched.withColumn(f"c{axis}", F.explode(F.sequence(edge(F.col(axis) - F.col("radius")), edge(F.col(axis) + F.col("radius")))))
    wanted = touched.select("latitude", "longitude", "km", F.struct("level", *[F.col(f"c{a}").alias(a) for a in AXES]).alias("cell"))
    there = levels.select("latitude", "longitude", "ids", _cell(F.col("level"), *map(F.col, AXES)).alias("cell"))
    found = wanted.alias("a").join(there.alias("b").hint("merge"), F.col("a.cell") == F.col("b.cell"))
    found = found.select("a.latitude", "a.longitude", "a.km", "b.ids", _distance("a", "b").alias("distance_km"))
    found = found.where(F.col("km").isNull() | (F.col("distance_km") <= F.col("km")))
    candidates = found.select("latitude", "longitude", "distance_km", F.explode("ids").alias("neighbour_id"))
    nearest = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "neighbour_id")
    candidates = candidates.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= count + 1)
    lists = candidates.groupBy(F.struct("latitude", "longitude").alias("place")).agg(F.sort_array(F.collect_list(F.struct("n", "neighbour_id", "distance_km"))).alias("near"))

    # A household is in the list of its own place, or others are enough to fill it.
    placed = join_per_key(homes.select("household_id", F.struct("latitude", "longitude").alias("place")), lists.hint("merge"), "place")
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("household_id")), 1, count)
    ranked = placed.select("household_id", F.posexplode(others).alias("place", "other"))
    return ranked.select("household_id", (F.col("place") + 1).alias("neighbour_rank"), "other.neighbour_id", "other.distance_km")


# Expected result (DuckDB): every pair of households measured.
NEAREST_HOUSEHOLDS_SQL = """
WITH h AS (
  SELECT household_id, latitude AS a, longitude AS o FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY
      CASE WHEN regexp_full_match(last_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_seen_date AS DATE) END DESC NULLS LAST,
      latitude, longitude) AS place
    FROM vehicle_records
    WHERE household_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) x
  WHERE place = 1
),
p AS (
  SELECT h.household_id, n.household_id AS neighbour_id, 2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin((radians(n.a) - radians(h.a)) / 2), 2) + cos(radians(h.a)) * cos(radians(n.a)) * pow(sin(radians(n.o - h.o) / 2), 2)))) AS distance_km
  FROM h JOIN h n ON h.household_id <> n.household_id
)
SELECT household_id, CAST(r AS INTEGER) AS neighbour_rank, neighbour_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY distance_km, neighbour_id) AS r FROM p) x
WHERE r <= 5"""
