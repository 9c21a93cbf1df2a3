"""Reading the raw input tables of the trip workload by name.

Each raw input (monthly trip files, lookups, API page captures, topic records) is
stored as one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy, so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
PAYMENTS = "payment_types"
RIDE_MESSAGES = "ride_messages"
BOOK_PAGES = "book_search_pages"
TRIP_API_PAGES = "trip_api_pages"
PRODUCTS = "product_feed"
PLAYERS = "player_profiles"
TRIP_FILE_LINES = "trip_file_lines"
DOCUMENTS = "documents"
QUESTIONS = "benchmark"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan the stored dataset ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))
