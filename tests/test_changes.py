"""The stream of year-over-year changes. All records are made up for the tests."""

import random
from datetime import datetime, timedelta

import pyarrow as pa

from aurum.streaming import changes

SCHEMA = (
    "load_id long, pos int, indicator struct<id: string, value: string>, country struct<id: string, value: string>, "
    "countryiso3code string, date string, value double, loaded_at timestamp"
)


def record(load_id, day, year, value, area="XAB", pos=0):
    return (load_id, pos, ("EC.A", "A"), ("X", "Xab"), area, str(year), value, datetime(2024, 1, 1) + timedelta(days=day))


def test_records_that_arrive_together_are_packed_by_series(monkeypatch):
    monkeypatch.setattr(changes, "PACKED_ROWS", 40)
    rows = [("EC.A" if i % 3 else None, f"X{i % 2}", 2000 + i, i, i, i, None if i == 7 else i / 2) for i in range(100)]
    names = [*changes.KEYS, *changes.RECORD]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows[at : at + 20]]) for at in range(0, 100, 20)]
    found = [row for batch in changes.packed(iter(batches)) for row in batch.to_pylist()]
    assert len(found) == 3 * 4  # four series, packed after 40, 80 and 100 records
    records = [(row["indicator"], row["area"], *each) for row in found for each in zip(*(row[name] for name in changes.RECORD))]
    assert sorted(records, key=lambda row: row[2]) == rows
