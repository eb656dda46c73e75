"""Polling a feed as a stream. All replies are made up for the tests."""

import json
import os
import time

from aurum.sources.landing import request_report
from aurum.sources.polling import PollingReader, land_polled, polled_replies


def offer(root, day, name, *replies):
    os.makedirs(f"{root}/offered_on={day}", exist_ok=True)
    with open(f"{root}/offered_on={day}/{name}.json", "w", encoding="utf-8") as file:
        for page_id, clock, status, body in replies:
            reply = {"page_id": page_id, "indicator_code": "EC.TEST.USD", "request_year": 2024, "page": page_id,
                     "fetched_at": f"{day}T{clock}+00:00", "http_status": status, "body": body}
            file.write(json.dumps(reply) + "\n")


def test_each_reply_lands_once_over_several_stops(spark, scratch_dir):
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    poll = lambda: {r.page_id: r for r in land_polled(polled_replies(spark, "folder", feed), out).collect()}
    assert poll() == {}
    text = '[{"pages": 4}, "é \\u00e9\u2028"]\r\n '
    offer(feed, "2024-05-01", "a", (1, "10:00:00.000001", 200, text), (2, "10:00:00.000001", 503, "<html>busy</html>"))
    offer(feed, "2024-05-01", "b", (3, "10:00:00.000001", None, None))
    landed = poll()
    assert sorted(landed) == [1, 2, 3] and landed[1].body == text and landed[3].body is None
    assert landed[1].fetched_at.microsecond == 1
    assert sorted(poll()) == [1, 2, 3]
    offer(feed, "2024-05-02", "a", (4, "00:00:00.000000", 200, text), (5, "23:59:59.999999", 200, ""))
    assert sorted(poll()) == [1, 2, 3, 4, 5]
    all_replies = land_polled(polled_replies(spark, "folder", feed), out)
    assert all_replies.count() == 5
    assert request_report(all_replies).first().failed_replies == 3


def test_positions_wait_until_the_feed_has_settled(scratch_dir):
    day = time.strftime("%Y-%m-%d", time.gmtime())
    offer(scratch_dir, day, "a", (1, "00:00:00.000000", 200, "x"))
    reached = PollingReader({"transport": "folder", "base": scratch_dir, "settle": "3600"}).latestOffset()["until"]
    assert reached <= (time.time() - 3600) * 1e6 + 1
    reader = PollingReader({"transport": "http", "base": "http://feed.example", "requests": "A:2023,A:2024", "interval": "60"})
    assert reader.latestOffset()["until"] % 60_000_000 == 0
    assert [s.request.year for s in reader.partitions({"until": 0}, {"until": 60})] == [2023, 2024]
