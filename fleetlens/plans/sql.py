"""Shared fragments of the reference SQL (DuckDB dialect) used by the tests.

Each query module states its expected result as SQL over views named after
the tables; these are the row sets most of them start from.
"""

# Reports with the active flag exactly 'false'.
ACTIVE = "SELECT * FROM vehicle_reports WHERE isinactive = 'false'"

# Active reports of a listed vehicle type.
KNOWN = ACTIVE + " AND vtype IN (0, 1, 2, 3, 4, 5)"

# One row per report: the copy from the earliest download.
DISTINCT = ("SELECT * FROM vehicle_reports "
            "QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY snapshot_id) = 1")

# One row per report: the copy from the latest download.
LATEST_COPY = DISTINCT.replace("ORDER BY snapshot_id", "ORDER BY snapshot_id DESC")

DISTINCT_ACTIVE = f"SELECT * FROM ({DISTINCT}) WHERE isinactive = 'false'"

DISTINCT_KNOWN = DISTINCT_ACTIVE + " AND vtype IN (0, 1, 2, 3, 4, 5)"


def millis(col: str) -> str:
    """Epoch milliseconds as a UTC timestamp with milliseconds (naive UTC
    wall time, independent of the DuckDB session's time zone)."""
    return f"epoch_ms({col})"


def seconds(col: str) -> str:
    """Epoch milliseconds cut to whole seconds, as a UTC timestamp."""
    return f"epoch_ms({col} // 1000 * 1000)"


def hour(col: str) -> str:
    return f"date_trunc('hour', epoch_ms({col}))"


def day(col: str) -> str:
    return f"CAST(epoch_ms({col}) AS DATE)"
