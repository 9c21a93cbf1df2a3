"""Paginated JSON APIs as a Spark data source, fetched in parallel on executors.

Two paging styles:

* ``offset`` - ``{offset}`` / ``{limit}`` in the URL, until the total the API reports
  (read from the first page at ``total_path``);
* ``page``   - ``{page}`` numbers from ``first_page`` to ``last_page``; an empty page is one row
  without a record.

Each output row is one record as JSON text with the page it came from and its place there
(``page bigint, position int, record string``); parse it with ``from_json`` and a schema.
Responses 429 and 5xx are retried with exponential back-off; other errors abort.

Register once per session with ``register(spark)`` and read with
``spark.read.format("paged_json").option("url", ...).load()``.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fareway.session import work_dir

SCHEMA = "page bigint, position int, record string"


def fetch_json(url: str, token: str | None = None, retries: int = 5, backoff: float = 0.5):
    """GET a JSON document, retrying 429 and 5xx responses with exponential back-off."""
    req = urllib.request.Request(url)
    if token:
        req.add_header("Authorization", f"Bearer {token}")
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(req, timeout=60) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            if (e.code == 429 or e.code >= 500) and attempt < retries:
                time.sleep(backoff * (2 ** attempt))
                continue
            raise


def select_records(doc, selector: str | None) -> list:
    """The list of records in a response: the top level, or a dotted path into it."""
    if selector:
        for part in selector.split("."):
            doc = doc.get(part) if isinstance(doc, dict) else None
    return list(doc or [])


class _Range(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.style = options.get("style", "page")
        self.selector = options.get("selector")
        self.token = options.get("token")
        self.limit = int(options.get("limit", "100"))
        self.total_path = options.get("total_path", "numFound")
        self.first_page = int(options.get("first_page", "1"))
        self.last_page = int(options.get("last_page", self.first_page))
        self.pages_per_task = int(options.get("pages_per_task", "8"))

    def _page_url(self, n: int) -> str:
        if self.style == "offset":
            return self.url.format(offset=n * self.limit, limit=self.limit)
        return self.url.format(page=n)

    def _records(self, n: int) -> list:
        return select_records(fetch_json(self._page_url(n), self.token), self.selector)

    def _page_count(self) -> int:
        if self.style == "page":
            return self.last_page - self.first_page + 1
        total = fetch_json(self._page_url(0), self.token)
        for part in self.total_path.split("."):
            total = total.get(part) if isinstance(total, dict) else None
        return -(-int(total or 0) // self.limit)

    def partitions(self):
        n = self._page_count()
        start = 0 if self.style == "offset" else self.first_page
        return [_Range(p, min(p + self.pages_per_task, start + n) - 1)
                for p in range(start, start + n, self.pages_per_task)]

    def read(self, partition: _Range):
        for n in range(partition.first, partition.last + 1):
            records = self._records(n)
            for position, record in enumerate(records):
                yield (n, position, json.dumps(record))
            if not records and self.style == "page":
                yield (n, None, None)


class PagedJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedJsonSource)


def scan_rest_pages(spark: SparkSession, url: str, selector: str | None = None,
                    first_page: int = 1, token: str | None = None, wave: int = 4) -> DataFrame:
    """Records of the numbered pages before the first empty one, as a stored table.

    Pages are fetched in parallel, in waves that double in size, until a wave has an empty page; what
    lies behind that page is left out.  Every page is asked for once, however often the table is read.
    """
    register(spark)
    pages, folder = None, work_dir(spark, "api-pages")
    while True:
        reader = (spark.read.format("paged_json").option("url", url).option("style", "page")
                  .option("first_page", str(first_page)).option("last_page", str(first_page + wave - 1)))
        for name, value in (("selector", selector), ("token", token)):
            reader = reader.option(name, value) if value else reader
        path = f"{folder}/from-{first_page}"
        reader.load().write.parquet(path)
        fetched = spark.read.schema(SCHEMA).parquet(path)
        pages = fetched if pages is None else pages.unionByName(fetched)
        end = fetched.where("record IS NULL").agg(F.min("page")).first()[0]
        if end is not None:
            return pages.where(F.col("page") < end)
        first_page, wave = first_page + wave, 2 * wave


def scan_rest_offset(spark: SparkSession, url: str, selector: str, limit: int = 100,
                     total_path: str = "numFound", token: str | None = None) -> DataFrame:
    """Read an offset-paginated API until the total it reports."""
    register(spark)
    r = (spark.read.format("paged_json").option("url", url).option("style", "offset")
         .option("selector", selector).option("limit", str(limit)).option("total_path", total_path))
    if token:
        r = r.option("token", token)
    return r.load()
