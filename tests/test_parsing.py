"""Parsing of made-up feed replies, including malformed ones."""

import datetime as dt
import json

from aurum.sources.pages import classify, page_records
from aurum.sources.spot import parse_quotes

T = dt.datetime(2025, 3, 1)
PAGE = "page_id bigint, indicator_code string, request_year int, page int, fetched_at timestamp, http_status int, body string"


def _page(pid, body, status=200):
    return (pid, "EC.TEST.USD", 2024, pid, T, status, body)


def test_page_status_and_records(spark):
    meta = {"page": 1, "pages": 2, "per_page": 50, "total": 3}
    good = json.dumps([meta, [
        {"countryiso3code": "XAB", "country": {"id": "XA", "value": "São Teste"}, "date": "2024", "value": 1.5},
        {"countryiso3code": " xac ", "country": {"id": "XA", "value": "Other"}, "date": "2024", "value": None},
        {"country": {"id": "XA", "value": "No code"}, "date": "2024"},
    ]], ensure_ascii=True)
    unescaped = json.dumps([meta, [{"countryiso3code": "XAD", "country": {"value": "São Teste"}, "value": 2}]],
                           ensure_ascii=False)
    rows = [
        _page(1, good),
        _page(2, unescaped),
        _page(3, json.dumps([{"message": [{"id": "120", "value": "Invalid value"}]}])),
        _page(4, json.dumps({"error": "Invalid request"})),
        _page(5, json.dumps([meta, None])),
        _page(6, "<html><body>Service Unavailable</body></html>", 503),
        _page(7, ""),
        _page(8, None),
    ]
    df = spark.createDataFrame(rows, PAGE)
    status = {r["page_id"]: (r["status"], r["records"]) for r in classify(df).collect()}
    assert status == {
        1: ("ok", 3), 2: ("ok", 1), 3: ("error", 0), 4: ("error", 0),
        5: ("no_records", 0), 6: ("unreadable", 0), 7: ("unreadable", 0), 8: ("unreadable", 0),
    }
    recs = {(r["page_id"], r["pos"]): r for r in page_records(df).collect()}
    assert set(recs) == {(1, 0), (1, 1), (1, 2), (2, 0)}
    assert recs[(1, 0)]["country_name"] == recs[(2, 0)]["country_name"] == "São Teste"
    assert recs[(1, 1)]["countryiso3code"] == " xac " and recs[(1, 1)]["value"] is None
    assert recs[(1, 2)]["countryiso3code"] is None and recs[(2, 0)]["value"] == 2.0


def test_a_page_with_anything_but_objects_has_no_records(spark):
    records = [[None], [{"date": "2024"}, None], [1], [["a"]], [{"date": "2024", "value": None}], []]
    pages = spark.createDataFrame([_page(i, json.dumps([{"page": 1}, found])) for i, found in enumerate(records)], PAGE)
    assert [(r["page_id"], r["pos"], r["date"]) for r in page_records(pages).collect()] == [(4, 0, "2024")]
    assert {r["page_id"]: r["records"] for r in classify(pages).collect()} == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1, 5: 0}


def test_spot_quote_labels(spark):
    rows = [
        (1, T, 200, '{"prev_close_price": 2436.4, "price": 2446.15}'),
        (2, T, 200, '{"prev_close_price": null}'),
        (3, T, 200, '{"prev_close_price": "2436.4"}'),
        (4, T, 200, '{"prev_close_price": 0}'),
        (5, T, 200, '{"prev_close_price": -5.0}'),
        (6, T, 403, '{"error": "Invalid API key"}'),
        (7, T, 502, "<html><body><h1>502 Bad Gateway</h1></body></html>"),
        (8, T, 200, ""),
        (9, T, 200, "[1, 2]"),
        (10, T, 200, '{"prev_close_price": 2000}'),
    ]
    df = spark.createDataFrame(rows, "quote_id bigint, requested_at timestamp, http_status int, body string")
    got = {r["quote_id"]: (r["status"], r["usd_per_troy_ounce"]) for r in parse_quotes(df).collect()}
    assert got == {
        1: ("ok", 2436.4), 2: ("no_price", None), 3: ("no_price", None), 4: ("no_price", None),
        5: ("no_price", None), 6: ("bad", None), 7: ("bad", None), 8: ("bad", None), 9: ("bad", None),
        10: ("ok", 2000.0),
    }
    kg = {r["quote_id"]: r["usd_per_kg"] for r in parse_quotes(df).collect()}
    assert abs(kg[10] - 64301.493) < 1e-3


def test_a_page_is_parsed_again_only_to_skip_pages_without_records(spark, capsys):
    pages = spark.createDataFrame([_page(1, json.dumps([{"page": 1}, [{"date": "2024"}]]))], PAGE)
    page_records(pages).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert 1 <= optimized.count("from_json(") <= 2
    assert optimized.count("get_json_object(") <= 2
