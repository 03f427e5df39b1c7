"""Where and when vehicles are slow: travel speed per map cell and hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine
from fleetlens.operators.barrier import evaluate_once
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS, time_bucket, with_previous
from fleetlens.plans import service
from fleetlens.plans.runner import reads

#: Shorter parts of a leg come from rounding where it passes a cell's corner.
LEAST_SHARE = 1e-9


def _crossings(start: Column, end: Column) -> Column:
    """Where a line between two coordinates, in cells, passes whole numbers: shares of its length."""
    first, last = F.ceil(F.least(start, end)), F.floor(F.greatest(start, end))
    passed = F.transform(F.sequence(first, last), lambda edge: (edge - start) / (end - start))
    return F.when((start != end) & (first <= last), passed).otherwise(F.array().cast("array<double>"))


def travel_speed_map(reports: DataFrame, cells_per_degree: int = 100, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Kilometres, seconds and speed per cell of 1/cells_per_degree degrees and UTC hour of day.

    A leg is the straight line between a trip's consecutive positions.  Its
    length and time, standing time included, are shared among the cells it crosses.
    """
    lat, lng = F.col("lat"), F.col("lng")
    fixes = service.trip_reports(reports, ["lat", "lng"], bucket_ms).where(
        lat.between(-90, 90) & lng.between(-180, 180) & ~((lat == 0) & (lng == 0)))
    legs = with_previous(fixes.select("id", "trip_no", "lastupdate", "objectid", "lat", "lng"), ["id", "trip_no"],
                         ["lastupdate", "objectid"], ["lastupdate", "lat", "lng"], time_bucket("lastupdate", bucket_ms))
    legs = legs.where(F.col("prev").isNotNull()).select(
        F.hour(F.timestamp_millis("prev.lastupdate")).cast("long").alias("hour"),
        (haversine(F.col("prev.lat"), F.col("prev.lng"), lat, lng) / 1000).alias("km"),
        ((F.col("lastupdate") - F.col("prev.lastupdate")) / 1000).alias("seconds"),
        *[(F.col(c) * cells_per_degree).alias(name) for c, name in
          [("prev.lat", "lat_from"), ("lat", "lat_to"), ("prev.lng", "lng_from"), ("lng", "lng_to")]])
    ends = F.array(F.lit(0.0), F.lit(1.0))
    cuts = F.array_sort(F.concat(ends, _crossings(F.col("lat_from"), F.col("lat_to")), _crossings(F.col("lng_from"), F.col("lng_to"))))
    cut = evaluate_once(legs, cuts=cuts)
    parts = cut.select("*", F.posexplode("cuts").alias("place", "since")).withColumn("until", F.get("cuts", F.col("place") + 1))
    share, middle = F.col("until") - F.col("since"), (F.col("until") + F.col("since")) / 2

    def cell(axis: str) -> Column:
        start, end = F.col(f"{axis}_from"), F.col(f"{axis}_to")
        return F.floor(start + (end - start) * middle).cast("long").alias(f"cell_{axis}")

    sums = parts.where(share >= LEAST_SHARE).groupBy(cell("lat"), cell("lng"), "hour").agg(
        F.sum(F.col("km") * share).alias("km"), F.sum(F.col("seconds") * share).alias("seconds"))
    return sums.withColumn("kmh", F.when(F.col("seconds") > 0, F.col("km") / F.col("seconds") * 3600))


run_travel_speed_map = reads("reports")(travel_speed_map)


# Reference SQL (DuckDB)

TRAVEL_SPEED_MAP_SQL = f"""WITH {service.TRIPS},
legs AS (
  SELECT objectid, lat * 100 AS b, lng * 100 AS y, lag(lat * 100) OVER w AS a, lag(lng * 100) OVER w AS x,
         lag(lastupdate) OVER w AS since, (lastupdate - lag(lastupdate) OVER w) / 1000 AS seconds,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * pow(sin(radians(lng - lag(lng) OVER w) / 2), 2)))) AS km
  FROM numbered WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
  WINDOW w AS (PARTITION BY id, trip_no ORDER BY lastupdate, objectid)),
cuts AS (
  SELECT objectid, unnest([0.0::DOUBLE, 1.0::DOUBLE]) AS t FROM legs WHERE since IS NOT NULL
  UNION ALL SELECT objectid, (k - a) / (b - a)
  FROM (SELECT *, unnest(range(ceil(least(a, b))::BIGINT, floor(greatest(a, b))::BIGINT + 1)) AS k FROM legs WHERE a <> b)
  UNION ALL SELECT objectid, (k - x) / (y - x)
  FROM (SELECT *, unnest(range(ceil(least(x, y))::BIGINT, floor(greatest(x, y))::BIGINT + 1)) AS k FROM legs WHERE x <> y)),
parts AS (SELECT objectid, t, lead(t) OVER (PARTITION BY objectid ORDER BY t) AS u FROM cuts)
SELECT CAST(floor(a + (b - a) * (t + u) / 2) AS BIGINT) AS cell_lat, CAST(floor(x + (y - x) * (t + u) / 2) AS BIGINT) AS cell_lng,
       CAST(hour(epoch_ms(since)) AS BIGINT) AS hour, sum(km * (u - t)) AS km, sum(seconds * (u - t)) AS seconds,
       CASE WHEN sum(seconds * (u - t)) > 0 THEN sum(km * (u - t)) / sum(seconds * (u - t)) * 3600 END AS kmh
FROM parts JOIN legs USING (objectid) WHERE u - t >= {LEAST_SHARE}
GROUP BY 1, 2, 3"""
