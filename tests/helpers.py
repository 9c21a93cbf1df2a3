import math

import duckdb


def norm(v):
    """Comparable form of a value: floats to 9 significant digits, times as ISO text."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.9g}")
    if hasattr(v, "isoformat"):
        return (1, v.isoformat().replace("T", " ").replace("+00:00", ""))
    if isinstance(v, (list, tuple)):
        return (1, str([norm(x) for x in v]))
    return (1, str(v))


def rows(records):
    return sorted(tuple(norm(x) for x in r) for r in records)


def duckdb_over(folder: str, names: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con


ALL_TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types", "ride_messages",
              "book_search_pages", "trip_api_pages", "product_feed", "player_profiles", "documents",
              "benchmark"]
