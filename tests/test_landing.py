import json
import os

import pytest

from aurum.plans.landed import landed_prices, landed_wages
from aurum.sources import landing
from aurum.sources.landing import TRANSPORTS, announced_pages, land_feeds, request_report, store_replies
from aurum.sources.wage_csv import REQUIRED_COLUMNS


def _save(root, code, year, page, body):
    folder = os.path.join(root, f"indicator_code={code}", f"request_year={year}", f"page={page}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write(body + "\n")


def test_every_announced_page_is_landed(spark, scratch_dir):
    # Made-up replies: a three-page feed, and a request whose reply is an error envelope.
    for p in (1, 2, 3):
        meta = {"page": p, "pages": 3, "per_page": 2, "total": 5}
        recs = [{"countryiso3code": f"XA{p}", "date": "2024", "value": p * 1.5}]
        _save(scratch_dir, "EC.TEST.USD", 2024, p, json.dumps([meta, recs]))
    _save(scratch_dir, "EC.TEST.USD", 2023, 1, json.dumps([{"message": [{"id": "120"}]}]))
    landed = land_feeds(spark, [("EC.TEST.USD", 2024), ("EC.TEST.USD", 2023)], "folder", scratch_dir)
    rows = sorted((r.request_year, r.page, r.http_status) for r in landed.collect())
    assert rows == [(2023, 1, 200), (2024, 1, 200), (2024, 2, 200), (2024, 3, 200)]
    bodies = {r.page: json.loads(r.body) for r in landed.where("request_year = 2024").collect()}
    assert bodies[2][1][0]["countryiso3code"] == "XA2"


def test_page_count_of_odd_replies():
    assert announced_pages('[{"pages": 4}, []]') == 4
    assert announced_pages("<html>busy</html>") == 0
    assert announced_pages('{"error": "x"}') == 0
    assert announced_pages('[{"pages": "4"}, null]') == 0


def test_pages_after_a_bad_first_reply_are_landed(spark, scratch_dir):
    # Made-up replies: the first page is an error page, the second tells that there are three.
    good = json.dumps([{"page": 2, "pages": 3}, [{"date": "2024", "value": 1.0}]])
    for page, body in ((1, "<html>busy</html>"), (2, good), (3, good)):
        _save(scratch_dir, "EC.TEST.USD", 2024, page, body)
    landed = land_feeds(spark, [("EC.TEST.USD", 2024)], "folder", f"file://{scratch_dir}")
    assert sorted(r.page for r in landed.collect()) == [1, 2, 3]


def test_folder_transport_refuses_remote_stores():
    with pytest.raises(ValueError, match="mounted folders"):
        TRANSPORTS["folder"]({"base": "hdfs://store/replies"}, "EC.TEST.USD", 2024, 1)


def test_no_page_is_lost_behind_many_bad_ones(spark, scratch_dir):
    # Made-up replies: six error pages before the one that tells the page count, and a request that never tells it.
    good = json.dumps([{"page": 7, "pages": 8}, [{"date": "2024", "value": 1.0}]])
    for page in range(1, 9):
        _save(scratch_dir, "EC.TEST.USD", 2024, page, good if page > 6 else "<html>busy</html>")
    _save(scratch_dir, "EC.TEST.USD", 2023, 1, "<html>busy</html>")
    landed = land_feeds(spark, [("EC.TEST.USD", 2024), ("EC.TEST.USD", 2023), ("EC.GONE.USD", 2023)], "folder", scratch_dir)
    stored = store_replies(landed, f"{scratch_dir}/landed")
    assert sorted(r.page for r in stored.where("request_year = 2024").collect()) == list(range(1, 9))
    report = {(r.indicator_code, r.request_year): tuple(r)[2:] for r in request_report(stored).collect()}
    assert report == {
        ("EC.TEST.USD", 2024): (8, 6, 200, 8, 2, False),
        ("EC.TEST.USD", 2023): (1, 1, 200, None, 0, False),
        ("EC.GONE.USD", 2023): (1, 1, 404, None, 0, False),
    }


def test_replies_are_stored_once_until_they_change(spark, scratch_dir):
    _save(scratch_dir, "a", 2024, 1, "first")
    land = lambda: store_replies(land_feeds(spark, [("a", 2024)], "folder", scratch_dir, url="{base}/{dataset}"), f"{scratch_dir}/landed")
    assert land().count() == land().count() == 1
    with open(os.path.join(scratch_dir, "indicator_code=a", "request_year=2024", "page=1", "part-0.txt"), "w") as f:
        f.write("revised\n")
    assert sorted(r.body for r in land().collect()) == ["first", "revised"]


class Reply:
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return None

    def read(self):
        return b"ok"


def test_http_requests_carry_the_callers_headers(monkeypatch):
    # The token is made up. No connection is opened: the call that would do so is replaced.
    seen = []

    def answer(request, timeout):
        seen.append((request.full_url, dict(request.header_items())))
        if len(seen) == 1:
            raise ConnectionResetError("gone")
        return Reply()

    monkeypatch.setattr(landing.urllib.request, "urlopen", answer)
    monkeypatch.setattr(landing.time, "sleep", lambda _: None)
    options = {"base": "http://feed.example/", "url": "{base}/{dataset}/USD?y={year}", "header.x-access-token": "made-up"}
    assert TRANSPORTS["http"](options, "X/U", 2024, 1) == (200, "ok")
    assert seen == [("http://feed.example/X%2FU/USD?y=2024", {"X-access-token": "made-up"})] * 2
    options["retries"] = "0"
    seen.clear()
    assert TRANSPORTS["http"](options, "X", 2024, 1) == (0, "gone")


def test_amounts_are_read_from_stored_replies(spark):
    # Made-up replies. The columns stand in another order, and one area holds a quote, a comma and a line break.
    header = ",".join(reversed(REQUIRED_COLUMNS))
    odd = 'X"A,\r\n B '
    body = f'{header}\r\nA, 1.5e2 ,2024,V,A,_T,QAB_PPP,EARN_MIN_CUR,"{odd.replace(chr(34), chr(34) * 2)}"\r\n,NaN,20x4,V,A,_T,"",EARN_MIN_CUR,XÄ\r\n'
    schema = "reply_id long, http_status int, body string"
    wages = spark.createDataFrame([(1, 200, body), (2, 200, header), (3, 200, None), (4, 503, "busy")], schema)
    assert [tuple(r) for r in landed_wages(wages).orderBy("item").collect()] == [
        ("wage", 1, 1, "EARN_MIN_CUR", 2024, odd, "QAB_PPP", 150.0),
        ("wage", 1, 2, "EARN_MIN_CUR", None, "XÄ", None, None),
    ]
    with pytest.raises(Exception, match="reply 5: missing column"):
        landed_wages(spark.createDataFrame([(5, 200, "REF_AREA,OBS_VALUE\nXAB,1")], schema)).collect()
    quotes = [(1, 200, '{"prev_close_price": 2000.5}'), (2, 503, '{"prev_close_price": 1.0}'), (3, 200, '{"error": "no"}')]
    prices = landed_prices(spark.createDataFrame(quotes, schema).selectExpr("*", "timestamp '2024-12-31 23:59:59' as requested_at"))
    assert {(r.reply_id, r.year, r.value) for r in prices.collect()} == {(1, 2024, 2000.5), (2, 2024, None), (3, 2024, None)}


def test_many_requests_share_a_bounded_number_of_tasks(spark, scratch_dir):
    # Made-up replies, one to every tenth request.
    requests = [(f"EC.T{number}.USD", 2024) for number in range(300)]
    for name, year in requests[::10]:
        _save(scratch_dir, name, year, 1, json.dumps([{"page": 1, "pages": 1}, []]))
    landed = land_feeds(spark, requests, "folder", scratch_dir)
    assert landed.rdd.getNumPartitions() <= landing.TASKS
    good = landed.where("http_status = 200").select("indicator_code").collect()
    assert sorted(r[0] for r in good) == sorted(name for name, _ in requests[::10])
    assert {r[0] for r in landed.select("indicator_code").collect()} == {name for name, _ in requests}
