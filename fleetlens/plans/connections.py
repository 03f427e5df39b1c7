"""How well lines connect at stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS, time_bucket, with_previous
from fleetlens.plans import service
from fleetlens.plans.runner import reads

LONGEST_WAIT_MS = 900_000
#: Arrivals at a station are matched in stretches of this length.
STRETCH_MS = 3_600_000


def arrivals(reports: DataFrame, stops: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Arrivals of vehicles with a line at stations: station_id, lineid, id, lastupdate."""
    rows = with_previous(service.trip_rows(reports).select("id", "lastupdate", "objectid", "laststopid", "lineid"), ["id"],
                         ["lastupdate", "objectid"], ["laststopid"], time_bucket("lastupdate", bucket_ms))
    came = rows.where((F.col("prev").isNull() | (F.col("prev.laststopid") != F.col("laststopid"))) & F.col("lineid").isNotNull())
    station = F.coalesce("parent_stop_id", "laststopid").alias("station_id")
    return (came.join(stops.select("stop_id", "parent_stop_id"), F.col("laststopid") == F.col("stop_id"), "left")
                .select(station, "lineid", "id", "lastupdate"))


def _next_arrivals(rows: pd.DataFrame, longest_wait_ms: int) -> pd.DataFrame:
    """Per pair of lines in a stretch: arrivals with an onward arrival, and their waits added up.

    Each line's arrivals are searched by time once for all others.  Where the
    next vehicle is the passenger's own, the line's next one by another vehicle counts.
    """
    rows = rows.sort_values(["lastupdate", "id"])
    lines, line = np.unique(rows["lineid"].to_numpy(str), return_inverse=True)
    vehicle = np.unique(rows["id"].to_numpy(str), return_inverse=True)[1]
    time, own = rows["lastupdate"].to_numpy(), rows["own"].to_numpy()
    found = []
    for to in range(len(lines)):
        at = np.flatnonzero(line == to)
        changes = np.flatnonzero(np.append(vehicle[at][1:] != vehicle[at][:-1], True)) + 1
        other = changes[np.searchsorted(changes, np.arange(len(at)), side="right")]
        start = np.flatnonzero(own & (line != to))
        first = np.searchsorted(time[at], time[start])
        start, first = start[first < len(at)], first[first < len(at)]
        first = np.where(vehicle[at[first]] == vehicle[start], other[first], first)
        start, first = start[first < len(at)], first[first < len(at)]
        wait = time[at[first]] - time[start]
        start, wait = start[wait <= longest_wait_ms], wait[wait <= longest_wait_ms]
        connected, waited = np.bincount(line[start], minlength=len(lines)), np.zeros(len(lines), np.int64)
        np.add.at(waited, line[start], wait)
        found += [(rows["station_id"].iloc[0], lines[i], lines[to], connected[i], waited[i]) for i in np.flatnonzero(connected)]
    return pd.DataFrame(found, columns=["station_id", "from_line", "to_line", "connected", "waited_ms"])


def where_lines_meet(placed: DataFrame) -> DataFrame:
    """Arrivals of the stations and stretches that more than one line serves; the others have nothing to change to."""
    together = Window.partitionBy("station_id", "stretch")
    lines = placed.withColumn("_first", F.min("lineid").over(together)).withColumn("_last", F.max("lineid").over(together))
    return lines.where(F.col("_first") != F.col("_last")).drop("_first", "_last")


def transfer_waits_at_stations(reports: DataFrame, stops: DataFrame, longest_wait_ms: int = LONGEST_WAIT_MS,
                               stretch_ms: int = STRETCH_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per station and pair of lines: arrivals, those with an onward vehicle within the longest wait, and the mean wait.

    A station's arrivals are dealt out by stretches of time, so a busy station
    is many groups.  An arrival also joins the earlier stretch from which it can
    be reached.  Arrivals are stored, as both the waits and the totals read them.
    """
    came = store(arrivals(reports, stops, bucket_ms), "station-arrivals")
    stretch = F.floor(F.col("lastupdate") / stretch_ms)
    reached = F.sequence(F.floor((F.col("lastupdate") - longest_wait_ms) / stretch_ms), stretch)
    placed = came.withColumn("stretch", F.explode(reached)).withColumn("own", F.col("stretch") == stretch)

    def next_arrivals(rows: pd.DataFrame) -> pd.DataFrame:
        return _next_arrivals(rows, longest_wait_ms)

    pairs = (where_lines_meet(placed).groupBy("station_id", "stretch")
             .applyInPandas(next_arrivals, "station_id long, from_line string, to_line string, connected long, waited_ms long")
             .groupBy("station_id", "from_line", "to_line")
             .agg(F.sum("connected").alias("connected"), F.sum("waited_ms").alias("waited_ms")))
    totals = came.groupBy("station_id", F.col("lineid").alias("from_line")).agg(F.count("*").alias("arrivals"))
    return pairs.join(totals, ["station_id", "from_line"]).select(
        "station_id", "from_line", "to_line", "arrivals", "connected", (F.col("waited_ms") / F.col("connected") / 1000).alias("mean_wait_s"))


run_transfer_waits_at_stations = reads("reports", "stops")(transfer_waits_at_stations)


# Reference SQL (DuckDB)

TRANSFER_WAITS_AT_STATIONS_SQL = f"""WITH {service.TRIPS},
arrivals AS (
  SELECT coalesce(s.parent_stop_id, m.laststopid) AS station_id, m.lineid, m.id, m.lastupdate, m.objectid
  FROM (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate, objectid) AS before FROM used) m
  LEFT JOIN stops s ON s.stop_id = m.laststopid
  WHERE m.laststopid IS DISTINCT FROM m.before AND m.lineid IS NOT NULL),
onward AS (
  SELECT a.station_id, a.lineid AS from_line, b.lineid AS to_line, a.objectid, min(b.lastupdate - a.lastupdate) AS wait
  FROM arrivals a JOIN arrivals b ON a.station_id = b.station_id AND a.lineid <> b.lineid AND a.id <> b.id
   AND b.lastupdate BETWEEN a.lastupdate AND a.lastupdate + {LONGEST_WAIT_MS}
  GROUP BY ALL)
SELECT o.station_id, o.from_line, o.to_line, any_value(t.arrivals) AS arrivals, count(*) AS connected,
       avg(o.wait) / 1000 AS mean_wait_s
FROM onward o JOIN (SELECT station_id, lineid, count(*) AS arrivals FROM arrivals GROUP BY ALL) t
  ON t.station_id = o.station_id AND t.lineid = o.from_line
GROUP BY o.station_id, o.from_line, o.to_line"""
