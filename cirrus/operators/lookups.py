"""Resolving coordinates and names: nearest observed place, air quality at a point,
geocoding against known locations, and per-location freshness."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.json import is_json
from cirrus.functions.time import hours_between, ts_literal
from cirrus.operators.versions import latest_per_key

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


class SphereGrid:
    """Cells on the sphere for a distance join of radius ``max_km``.

    Latitude bands are at least ``max_km`` high, so a match lies in the point's band
    or a neighbour.  Each band is cut into longitude cells at least as wide as the
    largest longitude difference any pair within ``max_km`` can have at the band's
    (and its neighbours') latitudes, so a match lies in the probed cell or a
    neighbouring one.  Near the poles a band is a single cell.  Every candidate
    lands in one cell; every point probes at most nine, so the join meets only
    nearby candidates, never all pairs.
    """

    def __init__(self, max_km: float):
        self.max_km = max_km
        # Degrees of latitude per max_km, widened slightly so rounding never loses a match.
        self.band_deg = min(180.0, max_km / (math.pi * EARTH_RADIUS_KM / 180.0) * 1.001 + 1e-9)
        self.half_angle = min(math.pi / 2, max_km / (2 * EARTH_RADIUS_KM))

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.band_deg)

    def cells_in_band(self, band: Column) -> Column:
        """Number of longitude cells in ``band``."""
        lower = F.lit(-90.0) + (band - 1) * self.band_deg
        upper = F.lit(-90.0) + (band + 2) * self.band_deg
        worst = F.least(F.greatest(F.abs(lower), F.abs(upper)), F.lit(90.0))
        ratio = F.lit(math.sin(self.half_angle)) / F.cos(F.radians(worst))
        width_deg = F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0))))
        cells = F.floor(F.lit(360.0) / width_deg)
        return F.when((worst >= 89.999) | (ratio >= 0.5) | cells.isNull(), F.lit(1)).otherwise(
            F.greatest(cells, F.lit(1))).cast("long")

    def cell(self, lon: Column, cells: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / (F.lit(360.0) / cells)).cast("long"), cells)

    def with_candidate_key(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """Each candidate's own (band, cell)."""
        keyed = df.withColumn("_band", self.band(F.col(lat)))
        keyed = keyed.withColumn("_cells", self.cells_in_band(F.col("_band")))
        return keyed.withColumn("_cell", self.cell(F.col(lon), F.col("_cells"))).drop("_cells")

    def with_probe_keys(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """One row per (band, cell) a point must probe: its band and both neighbours,
        and in each the point's cell and both neighbours (fewer where a band has
        fewer than three cells)."""
        bands = df.withColumn("_band", F.explode(F.array(*[self.band(F.col(lat)) + d for d in (-1, 0, 1)])))
        bands = bands.withColumn("_cells", self.cells_in_band(F.col("_band")))
        bands = bands.withColumn("_home", self.cell(F.col(lon), F.col("_cells")))
        cells = F.array_distinct(F.array(*[F.pmod(F.col("_home") + d, F.col("_cells")) for d in (-1, 0, 1)]))
        return bands.withColumn("_cell", F.explode(cells)).drop("_cells", "_home")


def newest_located(observations: DataFrame) -> DataFrame:
    """The newest observation with coordinates of each city id.

    The latest ``dt`` is a small hash aggregate; only the rows that have it compete further.
    """
    located = observations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    latest = located.groupBy(F.col("id").alias("_id")).agg(F.max("dt").alias("_dt"))
    newest = located.join(latest, (F.col("id") == F.col("_id")) & (F.col("dt") == F.col("_dt"))).drop("_id", "_dt")
    return latest_per_key(newest, ["id"])


def weather_at_points(points: DataFrame, observations: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Each point's nearest observed place within ``max_km`` and that place's newest
    observation; ties on the (6-decimal) distance go to the lowest id."""
    newest = newest_located(observations).select(
        "id", "city_name", "country_code", "latitude", "longitude", "temperature", "humidity", "weather_main", "dt")

    grid = SphereGrid(max_km)
    places = grid.with_candidate_key(newest, "latitude", "longitude")
    valid = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("point_id", "lat", "lon")
    probes = grid.with_probe_keys(valid, "lat", "lon")
    distance = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 6)
    near = probes.join(places, ["_band", "_cell"]).withColumn("distance_km", distance).where(F.col("distance_km") <= max_km)
    best = near.groupBy("point_id").agg(F.min_by(
        F.struct("id", "city_name", "country_code", "distance_km", "temperature", "humidity", "weather_main", "dt"),
        F.struct("distance_km", "id"),
    ).alias("m"))
    return points.join(best, "point_id", "left").select(
        "point_id", "lat", "lon", "m.id", "m.city_name", "m.country_code", "m.distance_km",
        "m.temperature", "m.humidity", "m.weather_main", "m.dt")


def air_pollution_at_points(points: DataFrame, responses: DataFrame) -> DataFrame:
    """Each point's newest landed air-quality payload requested for exactly its
    coordinates (ties to the highest response id)."""
    landed = responses.where(
        (F.col("endpoint") == "air_pollution") & F.col("error").isNull() & is_json(F.col("body"))
    ).select(
        F.col("params").getItem("lat").try_cast("double").alias("lat"),
        F.col("params").getItem("lon").try_cast("double").alias("lon"),
        "response_id", "body", "fetched_at",
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    newest = landed.groupBy("lat", "lon").agg(
        F.max_by(F.struct("response_id", "body", "fetched_at"), F.struct("fetched_at", "response_id")).alias("r"))
    return points.join(newest, ["lat", "lon"], "left").select(
        "point_id", "lat", "lon", "r.response_id", "r.body", "r.fetched_at")


def geocode_cities(place_names: DataFrame, locations: DataFrame, limit: int = 1) -> DataFrame:
    """Up to ``limit`` known locations per requested name (exact match; the country
    must match when given), ordered by country code then id; unmatched requests get
    one row of NULLs."""
    in_name = Window.partitionBy("city_name").orderBy("country_code", "id")
    in_country = Window.partitionBy("city_name", "country_code").orderBy("id")
    # Ranked before they meet the requests, so a popular name brings at most ``limit`` places along.
    places = locations.select(
        "id", "city_name", "country_code", "latitude", "longitude",
        F.row_number().over(in_name).alias("_of_name"), F.row_number().over(in_country).alias("_of_country"),
    ).where((F.col("_of_name") <= limit) | (F.col("_of_country") <= limit))
    rank = F.when(F.col("country").isNull(), F.col("_of_name")).when(
        F.col("country") == F.col("country_code"), F.col("_of_country"))
    return place_names.join(places, (F.col("city") == F.col("city_name")) & (rank <= limit), "left").select(
        "request_id", "city", "country", F.when(F.col("id").isNotNull(), rank).cast("int").alias("rank"),
        "id", "city_name", "country_code", "latitude", "longitude")


def city_freshness(
    locations: DataFrame, observations: DataFrame, as_of: dt.datetime | str | None = None, max_hours: float = 3.0
) -> DataFrame:
    """Hours since each known location's last observation (up to ``as_of``) and
    whether that is more than ``max_hours``; never observed counts as stale."""
    last = observations.where(F.col("dt") <= ts_literal(as_of)).groupBy("id").agg(F.max("dt").alias("last_dt"))
    hours = hours_between(ts_literal(as_of), F.col("last_dt"))
    return locations.join(last, "id", "left").select(
        "id", "city_name", "country_code", "last_dt", hours.alias("hours_since"),
        F.coalesce(hours > max_hours, F.lit(True)).alias("stale"),
    )


def observation_station_match(
    daily: DataFrame, stations: DataFrame, climate: DataFrame, max_km: float = 50.0
) -> DataFrame:
    """Each daily summary with the nearest station within ``max_km`` and that station's highest
    and lowest temperature of the day.

    Places repeat every day, so stations are looked up once for each distinct coordinate pair.
    """
    grid = SphereGrid(max_km)
    sites = grid.with_candidate_key(
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("station_id", F.col("name").alias("station_name"), F.col("latitude").alias("_lat"),
                F.col("longitude").alias("_lon")), "_lat", "_lon")
    places = daily.select("latitude", "longitude").distinct().where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    distance = F.round(haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")), 6)
    nearest = (
        grid.with_probe_keys(places, "latitude", "longitude").join(sites, ["_band", "_cell"])
        .withColumn("distance_km", distance).where(F.col("distance_km") <= max_km)
        .groupBy("latitude", "longitude")
        .agg(F.min_by(F.struct("station_id", "station_name", "distance_km"),
                      F.struct("distance_km", "station_id")).alias("s"))
        .select("latitude", "longitude", "s.*"))

    def reported(element: str) -> Column:
        return F.max_by("value", F.when(F.col("datatype") == element, F.col("extracted_at"))).alias(element.lower())

    extremes = climate.where(F.col("datatype").isin("TMAX", "TMIN")).groupBy("station_id", "date").agg(
        reported("TMAX"), reported("TMIN"))
    return (
        daily.join(nearest, ["latitude", "longitude"], "left").join(extremes, ["station_id", "date"], "left")
        .select("date", "city_name", "country_code", "avg_temperature", "min_temperature", "max_temperature",
                "station_id", "station_name", "distance_km", "tmax", "tmin"))


MAP_STEP = 0.5  # degrees between the points of the map


def temperature_map(observations: DataFrame, max_km: float = 150.0, as_of=None) -> DataFrame:
    """Current temperature on a half-degree grid, from each city's newest reading within
    ``max_km``, weighted by the inverse square of its distance.

    Each city meets only the grid points of its own surroundings: a band of latitudes and, in
    each, the longitudes that can be near enough.
    """
    known = observations.where(F.col("temperature").isNotNull() & (F.col("dt") <= ts_literal(as_of)))
    sources = newest_located(known).select("latitude", "longitude", "temperature")
    reach = math.degrees(max_km / EARTH_RADIUS_KM) * 1.001

    def steps(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.ceil(low / MAP_STEP), F.floor(high / MAP_STEP)))

    rows = sources.withColumn("row", steps(F.greatest(F.col("latitude") - reach, F.lit(-90.0)),
                                           F.least(F.col("latitude") + reach, F.lit(90.0))))
    lat = F.col("row") * MAP_STEP
    # Widest difference of longitude within reach, over all latitudes of the city's surroundings.
    worst = F.least(F.abs("latitude") + reach, F.lit(90.0))
    ratio = F.sin(F.radians(F.lit(reach / 2))) / F.cos(F.radians(worst))
    width = F.when((worst >= 89.9) | (ratio >= 1), 180.0).otherwise(F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0)))))
    around = 360 / MAP_STEP
    # Where the whole circle is in reach, each of its points counts once.
    west = F.col("longitude") - width
    east = F.least(F.col("longitude") + width, (F.ceil(west / MAP_STEP) + around - 1) * MAP_STEP)
    points = rows.withColumn("lat", lat).withColumn("column", steps(west, east)).withColumn("lon", F.pmod(F.col("column") + around / 2, F.lit(around)) * MAP_STEP - 180)
    km = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 6)
    near = points.withColumn("km", km).where(F.col("km") <= max_km)
    weight = F.when(F.col("km") > 0, 1 / F.nullif(F.col("km") * F.col("km"), F.lit(0.0)))
    return near.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("cities"), F.min("km").alias("nearest_km"),
        F.coalesce(F.avg(F.when(F.col("km") == 0, F.col("temperature"))),
                   F.sum(weight * F.col("temperature")) / F.sum(weight)).alias("temperature"))


# ------------------------------------------------------------------ nearest places at any distance
DEEPEST = 16            # boxes of the last level are about 200 m wide
SAME_DISTANCE = 1e-8    # squared chords that may round to the same distance differ by less


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    """A place as a point on the unit sphere."""
    across = F.cos(F.radians(lat))
    return [across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat))]


def _box(axes: list[Column], level: int) -> list[Column]:
    """The box that holds a point of the cube around the sphere, when each side is halved ``level`` times."""
    top = (1 << level) - 1
    return [F.least(F.floor((a + 1) / 2 * (1 << level)), F.lit(top)).cast("int").alias(f"box_{n}")
            for n, a in enumerate(axes)]


def nearest_places(points: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` known places nearest to each point, without any limit on distance, with their
    ``rank`` from 1; ties on the (6-decimal) distance go to the lowest id.

    The sphere lies in a cube that is halved again and again.  From level to level a point keeps only
    the boxes that can still hold one of its nearest places: those not farther away than boxes that
    are sure to hold ``k``.  These are a few at every level, however many places there are and
    however remote the point is.  A point without coordinates has one row of NULLs.
    """
    boxes = ["box_0", "box_1", "box_2"]
    # Of places at one position only k can matter.
    at_position = Window.partitionBy("latitude", "longitude").orderBy("id")
    places = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "_nth", F.row_number().over(at_position)).where(F.col("_nth") <= k)
    depth = min(DEEPEST, 2 + int(math.log(max(places.count(), 1), 4)))
    leaves = places.select("id", "city_name", "country_code", "latitude", "longitude",
                           *_box(_on_sphere(F.col("latitude"), F.col("longitude")), depth))
    held = leaves.groupBy(*boxes).agg(F.count("*").alias("n"))

    asked = points.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    open_boxes = asked.select("lat", "lon", *[F.lit(0).alias(b) for b in boxes])
    position = _on_sphere(F.col("lat"), F.col("lon"))
    for level in range(1, depth + 1):
        size = 2.0 / (1 << level)
        inner = held.groupBy(*[F.shiftright(b, depth - level).alias(f"in_{b}") for b in boxes]).agg(F.sum("n").alias("n"))
        lows = [F.col(f"in_{b}") * size - 1 for b in boxes]
        near = [F.greatest(low - a, a - low - size, F.lit(0.0)) for low, a in zip(lows, position)]
        far = [F.greatest(F.abs(a - low), F.abs(low + size - a)) for low, a in zip(lows, position)]
        halved = open_boxes.join(inner, [F.col(b) == F.shiftright(f"in_{b}", 1) for b in boxes]).select(
            "lat", "lon", *[F.col(f"in_{b}").alias(b) for b in boxes], "n",
            sum(d * d for d in near).alias("near"), sum(d * d for d in far).alias("far"))
        point = Window.partitionBy("lat", "lon")
        enough = F.sum("n").over(point.orderBy("far", *boxes).rowsBetween(Window.unboundedPreceding, 0)) >= k
        reach = F.min(F.when(F.col("enough"), F.col("far"))).over(point)
        open_boxes = halved.withColumn("enough", enough).withColumn("reach", reach).where(
            F.col("reach").isNull() | (F.col("near") <= F.col("reach") + SAME_DISTANCE)).select("lat", "lon", *boxes)

    distance = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 6)
    nearest = (
        open_boxes.join(leaves, boxes).withColumn("distance_km", distance)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lat", "lon").orderBy("distance_km", "id")))
        .where(F.col("rank") <= k))
    return points.join(nearest, ["lat", "lon"], "left").select(
        "point_id", "lat", "lon", "rank", "id", "city_name", "country_code", "distance_km")
