"""Collocations and spelling variants against plain versions, and web archives by round trips.

All texts and pages are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from aurum.llm import collocations, spelling_variants, web_archives

WORDS = "ab cd ef. gh ij, kl MN op\n qr st\t uv é\xa0x wx".split(" ")


def texts(seed, count, words):
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) for _ in range(draw.randrange(words))) for _ in range(count)]


def plain_collocations(rows, top, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(v for k, v in count.items() if len(k) == 1)
        frequent = {k: v for k, v in count.items() if len(k) > 1 and v >= least}
        inside = Counter()
        for phrase, a in frequent.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    inside[part] = max(inside[part], a)
        found = []
        for phrase, a in frequent.items():
            if not inside[phrase] or 100 * inside[phrase] < 50 * a:
                cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_equal_a_plain_count(spark, scratch_dir, shards):
    rows = [("en", t) for t in texts(1, 60, 30)] + [(None, t) for t in texts(2, 40, 30)]
    rows += [("en", "kl mn " * 4000), ("de", ""), ("de", None), ("en", "one, two"), ("en", "one, two")]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")
    found = collocations.collocations(docs.repartition(5), f"{scratch_dir}/phrases", top=20, least=5, shards=shards)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 20, 5)


def test_collocations_of_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, f"{scratch_dir}/phrases").collect() == []


def test_counts_of_different_phrases_take_few_bytes(spark, scratch_dir):
    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(200_000)))], "lang string, text string")
    never = np.full(collocations.SLOTS, collocations.NEVER, np.uint8)
    collocations.count_due(docs, 0, 1, 1, never).write.parquet(f"{scratch_dir}/counts")
    assert sum(f.stat().st_size for f in Path(f"{scratch_dir}/counts").glob("*.parquet")) < 5 * 200_000


def test_phrases_with_a_rare_part_are_not_spelt_out(spark):
    docs = spark.createDataFrame([("en", "ab cd ef gh")], "lang string, text string")
    flags = np.ones(collocations.SLOTS, bool)
    flags[collocations.Positions(pa.array(["cd"])).marks("en", 1) & (collocations.SLOTS - 1)] = False
    assert {r.phrase for r in collocations.spell_out(docs, 3, flags).collect()} == {"", "ab", "ef", "gh", "ef gh"}


def one_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LEAF_PAIRS", 4)
    draw = random.Random(3)
    words = ["".join(draw.choice("aeinrÉé") for _ in range(draw.randrange(6, 9))) for _ in range(150)]
    rows = [" ".join(draw.choice(words) for _ in range(40)) for _ in range(30)]
    rows += ["station " * 2000, "statiom " * 200, "statioms " * 20, "tatioms " * 2, "STATION9station", "a" * 5000 + " " + "a" * 4999, None, ""] * 2
    counts = Counter(w for text in rows for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if abs(len(w) - len(word)) < 2 and one_apart(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    docs = spark.createDataFrame([(t, "x") for t in rows], "text string, word string").repartition(3)
    found = spelling_variants.spelling_variants(docs, f"{scratch_dir}/words").collect()
    expected = {(w, forms[w], root(w), n, near[w], forms[w] and counts[forms[w]]) for w, n in counts.items()}
    assert len(found) == len(counts) and {tuple(r) for r in found} == expected
    assert root("tatioms") == "station"


@pytest.mark.parametrize("most", [1, 3, 10**6])
def test_near_words_do_not_depend_on_the_size_of_subtrees(spark, most):
    words = [("abcdefg", 5), ("abcdefh", 4), ("abcdegf", 3), ("abcdefgh", 2), ("bcdefgh", 9), ("zzzzzzz", 7)]
    found = spelling_variants.near_words(spark.createDataFrame(words, "word string, n long"), most)
    assert {tuple(r) for r in found.collect()} == {
        ("abcdefg", 2, 4, "abcdefh"), ("abcdefh", 2, 5, "abcdefg"), ("abcdefgh", 3, 9, "bcdefgh"), ("bcdefgh", 1, 2, "abcdefgh"),
    }


def test_spelling_variants_of_no_texts(spark, scratch_dir):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string"), f"{scratch_dir}/words").collect() == []


PAGES = [
    (4, "http://a.example/x", "<p>é\r\n\r\nWARC/1.1\r\n</p>"),
    (2, "http://a.example/y", "<p>same</p>"),
    (7, "http://b.example/\r\nWARC-Type: fake", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (1, "http://a.example/long", "long " * 100_000),
    (3, "", None),
    (5, "http://a.example/empty", ""),
    (6, "http://a.example/twice", "<p>twice</p>"),
    (6, "http://a.example/twice", "<p>twice</p>"),
    (None, "http://a.example/unnamed", "<p>same</p>"),
]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_give_back_what_was_written(spark, scratch_dir, compression):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    web_archives.write_archives(web_archives.page_records(pages.repartition(3)), scratch_dir, compression=compression, file_bytes="100")
    read = web_archives.read_archives(spark, scratch_dir, partition_bytes="1000")
    rows = {(r.record_id, r.target_uri): r for r in read.collect()}
    assert read.count() == len(PAGES)
    first = rows["urn:page:4", "http://a.example/x"]
    assert bytes(first.payload).decode() == PAGES[0][2] and first.payload_intact and first.content_type == "text/html; charset=utf-8"
    kinds = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in read.collect() if r.record_id.startswith("urn:page"))
    assert kinds == {
        ("urn:page:1", "response", None, 500_000): 1, ("urn:page:2", "response", None, 11): 1,
        ("urn:page:3", "response", None, 0): 1, ("urn:page:4", "response", None, 23): 1,
        ("urn:page:5", "revisit", "urn:page:3", 0): 1, ("urn:page:6", "response", None, 12): 2,
        ("urn:page:7", "revisit", "urn:page:2", 11): 1, ("urn:page:9", "revisit", "urn:page:2", 11): 1,
    }
    assert rows["urn:page:7", "http://b.example/%0D%0AWARC-Type: fake"].payload is None


def test_filters_on_headers_are_checked_before_payloads(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    web_archives.write_archives(web_archives.page_records(pages), scratch_dir)
    read = web_archives.read_archives(spark, scratch_dir)
    some = read.where("record_type = 'response' and target_uri like 'http://a.example/%' and payload_bytes > 20")
    left = [line for line in some._jdf.queryExecution().executedPlan().toString().splitlines() if "Filter " in line]
    assert len(left) == 1 and "payload_bytes" in left[0] and "record_type =" not in left[0]
    assert {r.record_id for r in some.collect()} == {"urn:page:1", "urn:page:4"}
    reader = web_archives.ArchiveReader({"path": scratch_dir, "payloads": "skip"})
    assert all(row[-1] is None for part in reader.partitions() for row in reader.read(part))


def test_archives_can_be_empty_but_not_cut_off(spark, scratch_dir):
    web_archives.write_archives(web_archives.page_records(spark.createDataFrame([], "page_id long, url string, html string")), scratch_dir)
    assert web_archives.read_archives(spark, scratch_dir).count() == 0
    with open(f"{scratch_dir}/cut.warc", "wb") as file:
        file.write(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(Exception, match="cut.warc.*cut off"):
        web_archives.read_archives(spark, scratch_dir).collect()
