"""Amounts at the price known when they landed, against a search of all prices. All rows are made up for the tests."""

import datetime as dt
import random

from aurum.plans.valuation import known_prices, last_known


def test_each_record_takes_the_price_known_last(spark):
    draw = random.Random(5)
    hour = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    stored = [(i, hour(draw.randrange(20, 400, 5)), None if i % 7 == 0 else 50.0 + i, 1.0 + i) for i in range(40)]
    stored += [(90, hour(500), None, None)]
    quotes = [(i, hour(draw.randrange(20, 400, 5)), 200, f'{{"prev_close_price": {i + 1}}}') for i in range(30)] + [(99, hour(30), 200, '{"error": 1}')]
    events = [(i, hour(draw.randrange(0, 600, 5))) for i in range(300)] + [(1000 + i, hour(77)) for i in range(50)] + [(2000, None)]
    prices = known_prices(
        spark.createDataFrame(stored, "row_id long, inserted_at timestamp, usd_per_kg double, usd_per_troy_ounce double"),
        spark.createDataFrame(quotes, "quote_id long, requested_at timestamp, http_status int, body string"),
    )
    known = [(r.known_at, r.from_quote, r.number, r.usd_per_kg) for r in prices.collect()]
    assert len(known) == 70
    found = last_known(spark.createDataFrame(events, "id long, landed_at timestamp"), prices, "landed_at").collect()
    assert len(found) == len(events)
    for row in found:
        best = max((p for p in known if row.landed_at and p[0] <= row.landed_at), default=(None,) * 4)
        assert (row.priced_at, row.usd_per_kg) == (best[0], best[3])
