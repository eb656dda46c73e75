"""Polling a feed as a stream: ``spark.readStream.format("feed_polling")``.

The position in the feed is an instant. Each batch takes what the feed offered after the last position and up to
the new one, and Spark saves both in the query's checkpoint before it reads, so a job that stops anywhere takes the
same span again or goes on behind it. A position is never later than ``settle`` seconds ago, by when
the feed shows all replies of an instant. There are two transports, as for a single landing:

* ``http`` fetches every page of all requests once in each ``interval`` seconds;
* ``folder`` reads replies that were saved as JSON lines under ``{base}/offered_on={date}/``, by the UTC date of their ``fetched_at``.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from aurum.sources.landing import HEADER, LANDED_SCHEMA, FeedReader, Request

REPLY_SCHEMA = f"page_id long, {LANDED_SCHEMA}"
DAY = "offered_on="
MICROS = 1_000_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(instant: dt.datetime) -> int:
    return (instant - EPOCH) // dt.timedelta(microseconds=1)


@dataclass
class Span(InputPartition):
    """Replies of one day, or to one request, offered after `start` and up to `end` (microseconds since 1970)."""

    start: int
    end: int
    day: str | None = None
    request: Request | None = None


class PollingReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.folder = self.options["base"].removeprefix("file://") if self.options.get("transport") == "folder" else None
        if self.folder and "://" in self.folder:
            raise ValueError(f"the folder transport reads mounted folders only, not {self.folder}")

    def initialOffset(self) -> dict:
        return {"until": 0}

    def days(self) -> list[str]:
        return sorted(name[len(DAY) :] for name in os.listdir(self.folder) if name.startswith(DAY)) if os.path.isdir(self.folder) else []

    def latestOffset(self) -> dict:
        settled = int((time.time() - float(self.options.get("settle", "60"))) * MICROS)
        if self.folder is None:
            interval = int(float(self.options.get("interval", "86400")) * MICROS)
            return {"until": settled // interval * interval}
        # A day that is over changes no more, so the position rests at the end of the last one until the feed goes on.
        days = self.days()
        over = micros(dt.datetime.fromisoformat(f"{days[-1]}T00:00:00+00:00") + dt.timedelta(days=1)) - 1 if days else 0
        return {"until": min(over, settled)}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        span = start["until"], end["until"]
        if self.folder is None:
            return [Span(*span, request=request) for request in FeedReader(self.options).requests()]
        first, last = ((EPOCH + dt.timedelta(microseconds=at)).date().isoformat() for at in span)
        return [Span(*span, day=day) for day in self.days() if first <= day <= last]

    def read(self, partition: Span) -> Iterator[tuple]:
        if partition.request:
            yield from ((None, *reply) for reply in FeedReader(self.options).replies(partition.request))
            return
        folder = os.path.join(self.folder, DAY + partition.day)
        for name in sorted(f for f in os.listdir(folder) if not f.startswith((".", "_"))):
            with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as lines:
                for reply in map(json.loads, lines):
                    fetched_at = dt.datetime.fromisoformat(reply["fetched_at"])
                    if partition.start < micros(fetched_at) <= partition.end:
                        fields = (reply.get(f) for f in ("page_id", "indicator_code", "request_year", "page"))
                        yield *fields, fetched_at, reply.get("http_status"), reply.get("body")


class FeedPolling(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feed_polling"

    def schema(self) -> str:
        return REPLY_SCHEMA

    def streamReader(self, schema) -> PollingReader:
        return PollingReader(self.options)


def polled_replies(spark: SparkSession, transport: str, base: str, headers: dict[str, str] | None = None, **options: str) -> DataFrame:
    """The feed's replies as a stream. ``requests`` (``dataset:year``, comma-separated) and the other options are those of the landing."""
    spark.dataSource.register(FeedPolling)
    named = {HEADER + name: value for name, value in (headers or {}).items()}
    return spark.readStream.format("feed_polling").options(transport=transport, base=base, **options, **named).load()


def land_polled(replies: DataFrame, folder: str, once: bool = True) -> DataFrame:
    """Land a stream of replies under ``folder`` and return all that have landed there so far.

    Errors land like good replies. The folder keeps the position, so calling this again goes on from it. With
    ``once`` the job ends when it has taken what the feed offers now; otherwise it goes on until it is stopped.
    """
    writer = replies.writeStream.format("parquet").option("path", f"{folder}/replies").option("checkpointLocation", f"{folder}/position")
    query = (writer.trigger(availableNow=True) if once else writer).start()
    query.awaitTermination()
    return replies.sparkSession.read.schema(REPLY_SCHEMA).parquet(f"{folder}/replies")
