"""Landing raw feed replies with a Python data source: the (dataset, year) requests are dealt among tasks.

A feed is described by the address of its replies, in which ``{dataset}``, ``{year}`` and ``{page}`` stand for
the request. A feed with ``{page}`` is read page by page, following the page count in the replies' metadata;
one without gives a single reply per request, such as a CSV file or a price quote. Every reply is landed as
it came, with its status and the time of the fetch, also when it is an error. Fetching runs on the executors;
nothing passes through the driver but the list of requests. There are two transports:

* ``http`` gets the address with the caller's request headers, a timeout and retries. A connection that
  fails gives a reply of status 0 whose body is the reason;
* ``folder`` reads replies saved under ``{base}/indicator_code={dataset}/request_year={year}/page={page}/``, with
  their status as a further folder ``http_status=...`` if it was not 200.

``store_replies`` adds replies to those landed before, and ``request_report`` tells which requests failed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from http.client import HTTPException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from aurum.sources import paths

LANDED_SCHEMA = "indicator_code string, request_year int, page int, fetched_at timestamp, http_status int, body string"
INDICATOR_PAGES = "{base}/{dataset}?date={year}&format=json&per_page={per_page}&page={page}"
HEADER = "header."  # options that start so are request headers
ABSENT_PAGES = 5  # missing pages in a row after which a request without a page count is over
TASKS = 128  # tasks among which the requests are dealt
ERROR_PAGES = 100  # error replies in a row after which a feed counts as down; its request is reported as failed


class Request(InputPartition):
    def __init__(self, dataset: str, year: int):
        self.dataset, self.year = dataset, year


class Requests(InputPartition):
    """Requests that one task sends, one after the other."""

    def __init__(self, requests: list[Request]):
        self.requests = requests


def address(options: dict, dataset: str, year: int, page: int) -> str:
    """Where the reply to one request is found."""
    parts = {"dataset": urllib.parse.quote(dataset, safe=""), "year": year, "page": page, "per_page": options.get("per_page", "50")}
    return options.get("url", INDICATOR_PAGES).format(base=options["base"].rstrip("/"), **parts)


def _http_fetch(options: dict, dataset: str, year: int, page: int) -> tuple[int, str]:
    headers = {name[len(HEADER) :]: value for name, value in options.items() if name.startswith(HEADER)}
    request = urllib.request.Request(address(options, dataset, year, page), headers=headers)
    timeout = float(options.get("timeout", "30"))
    retries = int(options.get("retries", "3"))
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            if exc.code < 500 or attempt == retries:
                return exc.code, exc.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException) as exc:  # no connection, a timeout or a reply that breaks off
            if attempt == retries:
                return 0, str(exc)
        time.sleep(2**attempt)
    return 0, ""


def _folder_fetch(options: dict, dataset: str, year: int, page: int) -> tuple[int, str]:
    base = options["base"].removeprefix("file://")
    if "://" in base:
        raise ValueError(f"the folder transport reads mounted folders only, not {base}")
    folder = os.path.join(base, f"indicator_code={dataset}", f"request_year={year}", f"page={page}")
    if not os.path.isdir(folder):
        return 404, ""
    status = 200
    for name in os.listdir(folder):
        if name.startswith("http_status="):
            status, folder = int(name.split("=")[1]), os.path.join(folder, name)
    text = ""
    for name in sorted(f for f in os.listdir(folder) if not f.startswith((".", "_"))):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as file:  # line ends stay as they are
            text += file.read()
    return status, text.removesuffix("\n")


TRANSPORTS = {"http": _http_fetch, "folder": _folder_fetch}


def announced_pages(body: str) -> int:
    """Page count from a reply's metadata; 0 when the reply has none."""
    try:
        doc = json.loads(body)
        pages = doc[0].get("pages") if isinstance(doc, list) and doc and isinstance(doc[0], dict) else None
        return int(pages) if isinstance(pages, int) and pages > 0 else 0
    except (ValueError, TypeError):
        return 0


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def requests(self) -> list[Request]:
        reqs = []
        for item in self.options.get("requests", "").split(","):
            if item.strip():
                dataset, year = item.strip().rsplit(":", 1)
                reqs.append(Request(dataset, int(year)))
        return reqs

    def partitions(self) -> list[Requests]:
        reqs = self.requests()
        return [Requests(reqs[first::TASKS]) for first in range(min(TASKS, len(reqs)))]

    def read(self, partition: Requests):
        for request in partition.requests:
            yield from self.replies(request)

    def replies(self, request: Request):
        """All replies to one request."""
        fetch = TRANSPORTS[self.options.get("transport", "http")]
        follows = "{page}" in self.options.get("url", INDICATOR_PAGES)
        page, last, absent, errors = 1, 0 if follows else 1, 0, 0
        # Any good reply tells the page count. Until one does, the next pages are tried as well.
        while page <= last or not last and absent < ABSENT_PAGES and errors < ERROR_PAGES:
            status, body = fetch(self.options, request.dataset, request.year, page)
            if follows:
                last = max(last, announced_pages(body))
            missing = status in (0, 404) or not body.strip()
            absent, errors = (absent + 1, errors) if missing else (0, errors + 1)
            if last or status != 404 or page == 1:
                yield (request.dataset, request.year, page, dt.datetime.now(dt.timezone.utc), status, body)
            page += 1


class FeedDataSource(DataSource):
    """``spark.read.format("economic_feed")`` with options requests, transport, base."""

    @classmethod
    def name(cls) -> str:
        return "economic_feed"

    def schema(self) -> str:
        return LANDED_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def land_feeds(
    spark: SparkSession, requests: list[tuple[str, int]], transport: str, base: str, headers: dict[str, str] | None = None, **options: str
) -> DataFrame:
    """Fetch every reply to each (dataset, year) request; one row per reply.

    ``headers`` go with every HTTP request, an access token for example. Spark hides options whose names hold
    ``token``, ``secret`` or ``password`` from its plans and logs.
    """
    spark.dataSource.register(FeedDataSource)
    reqs = ",".join(f"{d}:{y}" for d, y in requests)
    return (
        spark.read.format("economic_feed")
        .option("requests", reqs)
        .option("transport", transport)
        .option("base", base)
        .options(**options, **{HEADER + name: value for name, value in (headers or {}).items()})
        .load()
    )


def store_replies(landed: DataFrame, folder: str) -> DataFrame:
    """Add replies to those stored in a folder and return all of them.

    A reply that is stored already, with the same request, status and body, is not added again.
    """
    spark = landed.sparkSession
    if paths.exists(spark, folder):
        same = ["indicator_code", "request_year", "page", "http_status", "digest"]
        digest = F.sha2("body", 256).alias("digest")
        known = spark.read.schema(LANDED_SCHEMA).parquet(folder).select(*same[:-1], digest).distinct().alias("known")
        match = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in same]
        landed = landed.withColumn("digest", digest).alias("new").join(known, match, "left_anti").drop("digest")
    landed.write.mode("append").parquet(folder)
    return spark.read.schema(LANDED_SCHEMA).parquet(folder)


def request_report(landed: DataFrame, paged: bool = True) -> DataFrame:
    """One row per request: replies, failed ones with the status of the last, pages announced and received.

    A reply failed if its status is not 200, its body is blank or, in a feed of pages, it tells no page count.
    ``complete`` holds if every announced page, or the only reply of a feed without pages, came at least once.
    """
    pages = F.get_json_object("body", "$[0].pages").try_cast("int")
    good = (F.col("http_status") == 200) & (F.length(F.trim("body")) > 0) & (pages.isNotNull() if paged else F.lit(True))
    good = F.coalesce(good, F.lit(False))
    return (
        landed.groupBy("indicator_code", "request_year")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(~good).alias("failed_replies"),
            F.max(F.when(~good, F.struct("fetched_at", "page", "http_status"))).getField("http_status").alias("last_failed_status"),
            (F.max(F.when(good, pages)) if paged else F.lit(1)).alias("announced_pages"),
            F.count_distinct(F.when(good, F.col("page"))).alias("received_pages"),
        )
        .withColumn("complete", F.coalesce(F.col("received_pages") >= F.col("announced_pages"), F.lit(False)))
    )
