"""Places on the globe: namesakes told apart by context, a smoothed heat layer, and clusters of neighbouring places."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.components import connected_components

EARTH_RADIUS_KM = 6371.0

#: Share of a point's weight that goes 0, 1 and 2 cells away, each way.
SPREAD = (6 / 16, 4 / 16, 1 / 16)

#: Cell sizes of the heat layer's zoom levels, in degrees.
ZOOM_LEVELS = (1, 2, 5, 10)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


# ---------------------------------------------------------------------------
# Namesakes.
# ---------------------------------------------------------------------------

def settle(names: list[int], place_ids: list[int], latitude: list[float], longitude: list[float],
           importance: list[float]) -> list[int]:
    """Places of the candidates chosen, one for each name of a post; all lists have an entry for each candidate.

    Names with one candidate are settled first, or else the most important
    candidate settles its name.  Then the candidate nearest to any settled
    place settles its name, until none is left.  Ties go to the lowest place_id.
    """
    order = np.argsort(place_ids, kind="stable")
    name = np.array(names)[order]
    lat, lon = np.radians(np.array(latitude, float)[order]), np.radians(np.array(longitude, float)[order])
    left = np.ones(len(name), bool)
    nearest = np.full(len(name), np.inf)
    chosen = []

    def take(i: int) -> None:
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * math.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        np.minimum(nearest, h, out=nearest)  # grows with the distance
        left[name == name[i]] = False
        chosen.append(int(order[i]))

    alone = np.flatnonzero(np.bincount(name)[name] == 1)
    for i in alone if len(alone) else [int(np.argmax(np.array([-math.inf if x is None else x for x in importance])[order]))]:
        take(i)
    while left.any():
        take(int(np.argmin(np.where(left, nearest, np.inf))))
    return chosen


def geocode_in_context(mentions: DataFrame, gazetteer: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, place_id, name, latitude, longitude, full_address)``: one place for each name that a post mentions.

    ``mentions`` has ``location``.  Candidates are gazetteer rows with
    coordinates whose name equals the mention ignoring case; :func:`settle`
    chooses among them by the post's other places.  Names without a
    candidate have no row, and repeated mentions change nothing.
    """
    place = ["place_id", "name", "latitude", "longitude", "full_address"]
    namesakes = (gazetteer.where("latitude is not null and longitude is not null").select(*place, "importance").distinct()
                 .groupBy(F.lower("name").alias("key")).agg(F.collect_list(F.struct(*place, "importance")).alias("candidates")))
    names = (mentions.select(id_col, F.lower("location").alias("key")).distinct().join(namesakes, "key")
             .groupBy(F.col(id_col).alias("id")).agg(F.collect_list("candidates").alias("names")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for post, held in zip(batch["id"].to_pylist(), batch["names"].to_pylist()):
                every = [(n, c) for n, candidates in enumerate(held) for c in candidates]
                columns = ([c[k] for _, c in every] for k in ("place_id", "latitude", "longitude", "importance"))
                rows += [{"id": post} | every[i][1] for i in settle([n for n, _ in every], *columns)]
            yield from pa.Table.from_pylist(rows, schema).to_batches()

    schema = pa.schema([("id", pa.string()), ("place_id", pa.int64()), ("name", pa.string()), ("latitude", pa.float64()),
                        ("longitude", pa.float64()), ("full_address", pa.string())])
    return names.mapInArrow(choose, "id string, place_id long, name string, latitude double, longitude double, full_address string"
                            ).withColumnRenamed("id", id_col)


# ---------------------------------------------------------------------------
# Heat layer.
# ---------------------------------------------------------------------------

def heat_surface(points: DataFrame, levels: tuple[int, ...] = ZOOM_LEVELS) -> DataFrame:
    """``(cell_size, cell_lat, cell_lon, weight)``: the points' weight, smoothed, at several zoom levels.

    Points off the globe are left out.  Weights are summed per one-degree cell
    before they spread, so the work after the first aggregate is bounded by
    the globe's 64,800 cells.  A cell's weight goes to the 25 cells around it
    by :data:`SPREAD`, round the globe at 180 degrees; what would pass a pole
    stays in the row at that pole.  Each level keeps the total weight.
    """
    on_globe = points.where("abs(latitude) <= 90 and abs(longitude) <= 180")
    row, column = F.floor("latitude").cast("int"), F.floor("longitude").cast("int")
    cells = on_globe.groupBy(F.least(row, F.lit(89)).alias("row"), F.when(column == 180, -180).otherwise(column).alias("column")).agg(
        F.sum("weight").alias("weight"))
    reach = range(1 - len(SPREAD), len(SPREAD))
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(SPREAD[abs(i)] * SPREAD[abs(j)]).alias("share"))
                       for i in reach for j in reach])
    spread = (cells.select("row", "column", "weight", F.explode(around).alias("to"))
              .groupBy(F.least(F.greatest(F.col("row") + F.col("to.i"), F.lit(-90)), F.lit(89)).alias("row"),
                       (F.pmod(F.col("column") + F.col("to.j") + 180, F.lit(360)) - 180).alias("column"))
              .agg(F.sum(F.col("weight") * F.col("to.share")).alias("weight")))
    sizes = F.explode(F.array(*map(F.lit, levels))).alias("cell_size")
    part = lambda c: F.floor(F.col(c) / F.col("cell_size")).cast("int")
    return (spread.select("*", sizes).groupBy("cell_size", part("row").alias("cell_lat"), part("column").alias("cell_lon"))
            .agg(F.sum("weight").alias("weight")))


# ---------------------------------------------------------------------------
# Clusters.
# ---------------------------------------------------------------------------

def near_pairs(places: DataFrame, distance: float) -> DataFrame:
    """``(a, b)``: locations at most ``distance`` km apart, both ways round and each with itself.

    ``places`` has ``location``, ``latitude`` and ``longitude``.  Places are dealt
    into cubes as wide as the distance, cut through the globe in three
    dimensions, so that neighbours lie in touching cubes everywhere, at the
    poles and across 180 degrees too.
    """
    side = 2 * math.sin(min(distance / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 or 1e-9
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cube = [F.floor(x / side).cast("int") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    dealt = places.select("location", "latitude", "longitude", *[c.alias(n) for c, n in zip(cube, "xyz")])
    step = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    reached = dealt.select(F.col("location").alias("b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"), "x", "y", "z")
    for axis in "xyz":
        reached = reached.withColumn("step", step).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    near = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b")) <= distance
    return dealt.join(reached, ["x", "y", "z"]).where(near).select(F.col("location").alias("a"), "b")


def place_clusters(mentions: DataFrame, work_dir: str, distance: float = 400.0, least: int = 10) -> DataFrame:
    """``(location, cluster)``: dense places, joined where one lies near the next.

    ``mentions`` has ``location``, ``latitude``, ``longitude`` and ``id``, the post.  A
    place is dense when ``least`` different posts mention it or places at most
    ``distance`` km away.  Clusters are named by their smallest location.
    Tables of places, never of posts, are written to ``work_dir`` between steps.

    Pairs of near places grow with the places named, not with the posts.
    Where one place alone has ``least`` posts, all places near it are dense;
    only the posts of rarer places are counted together.
    """
    spark = mentions.sparkSession
    posts = mentions.select("location", "id").distinct()
    places = (mentions.groupBy("location").agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"))
              .join(posts.groupBy("location").agg(F.count("*").alias("posts")), "location"))
    places.write.parquet(f"{work_dir}/places.parquet")
    places = spark.read.parquet(f"{work_dir}/places.parquet")
    near_pairs(places, distance).write.parquet(f"{work_dir}/near.parquet")
    near = spark.read.parquet(f"{work_dir}/near.parquet")

    busy = places.where(F.col("posts") >= least).select(F.col("location").alias("b"))
    by_one = near.join(busy, "b", "left_semi").select("a").distinct()
    rare = posts.join(places.where(F.col("posts") < least).select("location"), "location", "left_semi")
    together = (near.join(by_one, "a", "left_anti").join(rare.withColumnRenamed("location", "b"), "b")
                .groupBy("a").agg(F.count_distinct("id").alias("posts")).where(F.col("posts") >= least).select("a"))
    by_one.union(together).write.parquet(f"{work_dir}/dense.parquet")
    dense = spark.read.parquet(f"{work_dir}/dense.parquet")
    links = near.join(dense, "a", "left_semi").join(dense.withColumnRenamed("a", "b"), "b", "left_semi")
    return connected_components(links, work_dir).select(F.col("node").alias("location"), F.col("component").alias("cluster"))
