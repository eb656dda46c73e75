"""Near copies, leaks, licences, personal data and the quality sample against plain versions.

All texts, addresses, numbers and keys are made up for the tests.
"""

import random
import re
from itertools import combinations

import numpy as np
import pytest


import corpus_pipeline
from aurum.llm import benchmark_leaks, importance, licences, near_copies, near_vectors, personal_data
from aurum.llm.links import components

draw = random.Random(8)


def prose(count):
    return [draw.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(draw.randrange(60)) for _ in range(count)]


def edited(text, changes):
    text = list(text)
    for at in draw.sample(range(len(text)), changes):
        text[at] = f"new{draw.randrange(10**6)}"
    return text


def table(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, same string, links int").repartition(4)


def classes(count, pairs):
    parent = list(range(count))
    for _ in range(count):
        for a, b in pairs:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_near_copies_equal_all_pairs(spark, scratch_dir):
    texts = [None, "", "...", "one two", "One two!", "one two three"]
    for size in (40, 100, 300):
        base = prose(size)
        texts += [" ".join(t) for t in (base, base, *(edited(base, k) for k in (1, 1, 2, 3, 4)))]
    hot = prose(120)
    texts += [" ".join(edited(hot, draw.randrange(3))) for _ in range(300)]  # more than one block of near copies
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall("[a-z0-9]+", (t or "").lower())) else set() for t in texts]
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    links = [sum(i in pair for pair in pairs) for i in range(len(texts))]
    rows = near_copies.near_copies(table(spark, texts), scratch_dir).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == classes(len(texts), pairs)
    assert np.abs(np.array([r.n_links for r in rows]) - links).sum() <= 0.002 * sum(links)  # the forest's target recall
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_near_copies_of_an_empty_table(spark, scratch_dir):
    assert near_copies.near_copies(table(spark, ["x"]).limit(0), scratch_dir).count() == 0


def test_near_vectors_equal_all_pairs(spark, scratch_dir):
    made = np.random.default_rng(3)
    rows, centres = [], made.normal(size=(12, 48))
    for i in range(240):
        noise = made.normal(size=48) * made.choice([0, 0.05, 0.14, 0.3])
        rows.append((i, (centres[i % 12] + noise).tolist(), i % 12 % 3))
    odd = [None, [0.0] * 48, [1.0, None] * 24, [float("nan")] * 48, [1.0, 2.0], [2.0, 4.0], []]
    rows += [(240 + i, vector, 0) for i, vector in enumerate(odd)] + [(250, rows[0][1], None), (251, [2 * x for x in rows[0][1]], 0)]
    able = {i: (label, np.array(v, float)) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    pairs = []
    for (a, (la, x)), (b, (lb, y)) in combinations(able.items(), 2):
        if la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            pairs.append((a, b))
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, item string")
    found = {r.vec_id: r for r in near_vectors.near_vectors(vectors, scratch_dir).collect()}
    assert len(found) == len(rows) and len(pairs) > 300
    parent = classes(252, pairs)
    assert all(r.component_id == parent[i] and r.n_links == sum(i in p for p in pairs) for i, r in found.items())
    assert near_vectors.near_vectors(vectors.limit(0), f"{scratch_dir}/none").count() == 0


def test_components_of_a_long_chain(spark, scratch_dir):
    edges = spark.createDataFrame([(i, i + 1) for i in range(5, 45)] + [(60, 61), (61, 60), (7, 7)], "item long, root long")
    found = {r.item: r.component for r in components(edges, scratch_dir).collect()}
    assert found == {i: 5 for i in range(6, 46)} | {61: 60}


def test_leaks_equal_exact_containment(spark):
    items = [prose(n) for n in (5, 12, 20, 37, 57, 400)] + [["too", "short"]]
    texts = [" ".join(prose(3000) + item + prose(50)) for item in items]
    texts += [" ".join(prose(30) + edited(item, 1) + prose(30)) for item in items] + [" ".join(item[: len(item) // 2]) for item in items]
    texts += [None, "", texts[2]]
    grams = lambda text: {tuple(w[i : i + 5]) for w in [re.findall("[a-z0-9]+", (text or "").lower())] for i in range(len(w) - 4)}
    expected = {}
    for item_id, item in enumerate(items):
        wanted = grams(" ".join(item))
        for doc_id, text in enumerate(texts):
            if wanted and (share := len(wanted & grams(text)) / len(wanted)) >= 0.8:
                expected[doc_id, item_id] = share
    wanted = spark.createDataFrame([(i, " ".join(item).upper(), 1) for i, item in enumerate(items)] + [(99, None, 1)], "item_id long, text string, item int")
    found = benchmark_leaks.find_leaks(table(spark, texts), wanted)
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == pytest.approx(expected)
    assert benchmark_leaks.find_leaks(table(spark, texts), wanted.limit(0)).count() == 0


def test_licence_spans(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [f"Some words. {notice}. MIT license, mit License", "licensed, as said, under the apache software license version 2.0", "mit or license", None, "", "General public-license"]
    rows = {i: [] for i in range(len(texts))}
    for r in licences.licence_spans(table(spark, texts)).where("label is not null").collect():
        rows[r.doc_id].append((r.label, r.exact, r.first_word, r.last_word))
    assert {("apache", True, 5, 6), ("mit", True, 10, 11), ("mit", True, 12, 13), ("apache", False, 2, 9)} <= set(rows[0])
    assert sum(exact for _, exact, _, _ in rows[0]) == 3
    assert rows[5] == [("gpl", True, 0, 2)]
    assert rows[2] == rows[3] == rows[4] == []
    assert licences.licence_spans(table(spark, texts)).select("doc_id").distinct().count() == len(texts)
    assert licences.licence_spans(table(spark, texts).limit(0)).count() == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_fixed_forms_equal_the_plain_patterns(spark):
    parts = ["a@b.co", "@", ".", "1.2.3.4", "300.1.1.1", "0255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (417) 555-1301", "+", " ", "9", "é", "x_y@z.d.e", "-", "  ", "7", "\n", "c@d"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 12))) for _ in range(400)] + [None, "", "1" * 4000, "a" * 4000 + "@b.c"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.base_spans(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = [(kind, m.start(), m.end()) for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text or "") if holds(m[0])]
        assert found[i] == expected, text


def test_contexts_lead_to_unseen_identifiers_and_redaction(spark, scratch_dir):
    keys = [f"secret = '{draw.randrange(16**20):020x}f'" for _ in range(8)]
    texts = [f"here {key} stands" for key in keys] + ["then secret = 'Hunter-2000' too", "a.b@c.de wrote, model: RX-2000-B9", "plain words", None]
    found = personal_data.personal_data(table(spark, texts), f"{scratch_dir}/found")
    added = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "found"] for r in found.collect()}
    assert added[8] == [(15, 26)] and all(added[i] for i in range(8))
    assert added[9] == added[10] == added[11] == []
    clean = {r.doc_id: r for r in personal_data.redact(table(spark, texts), found).collect()}
    assert clean[8].text == "then secret = '<found>' too" and clean[9].text == "<email> wrote, model: RX-2000-B9"
    assert clean[10].text == "plain words" and clean[11].text is None and clean[0].same == "x"


def test_plain_words_before_seeds_lead_to_identifiers(spark, scratch_dir):
    names = ["ann", "bob", "cat", "dan", "eve", "fay"]
    texts = [f"Please write to contact address {name}@mail.example today" for name in names]
    texts += ["her contact  address: Pager-20417 rings", "the part number RX-2000-B9 fits", "contact Pager-99999", "again Pager-20417"]
    found = personal_data.personal_data(table(spark, texts), f"{scratch_dir}/plain")
    added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "found"] for r in found.collect()}
    assert {i: values for i, values in added.items() if values} == {6: ["Pager-20417"], 9: ["Pager-20417"]}


def test_a_long_text_full_of_identifiers(spark):
    parts = [f"{i}@mail.example id{i:07d} +1 202 555 {i:04d}, é" for i in range(3000)]
    text = " ".join(parts)
    row = personal_data.base_spans(table(spark, [text])).first()
    expected = [(kind, m.start(), m.end()) for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text) if holds(m[0])]
    assert [tuple(span) for span in row.spans] == expected and len(expected) == 6000
    others = [(s.start, s.end) for s in row.strings if not s.in_base]
    assert others == [m.span() for m in re.finditer(r"id\d{7}", text)]


def test_quality_sample_on_held_out_documents(spark, scratch_dir):
    good = [" ".join(prose(draw.randrange(5, 200))) for _ in range(300)]
    bad = ["##".join(prose(60)) if i % 2 else " ".join(["spam"] * 80) for i in range(60)]
    docs = table(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(360) if i % 3 == 0], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r.kept for r in importance.resample(docs, labels, f"{scratch_dir}/a").collect()}
    held_out = [i for i in range(360) if i % 3]
    assert len(rows) == 362 and rows[360] and rows[361]
    assert sum(rows[i] == (i < 300) for i in held_out) >= 0.98 * len(held_out)
    assert all(r.kept for r in importance.resample(docs, labels.limit(0), f"{scratch_dir}/b").collect())
    assert importance.resample(docs.limit(0), labels, f"{scratch_dir}/c").count() == 0


def test_quality_sample_leaves_out_toxic_documents(spark, scratch_dir):
    # Made-up texts; every fourth holds two made-up insults in one place among many plain words.
    texts = [prose(draw.randrange(100, 400)) for _ in range(400)]
    for text in texts[::4]:
        at = draw.randrange(len(text))
        text[at:at] = draw.sample(["grobnik", "flurzel", "snorvik"], 2)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    rows = importance.resample(table(spark, [" ".join(text) for text in texts]), labels, f"{scratch_dir}/a").collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 400 and not any(i % 4 == 0 for i in kept)
    assert len(kept) >= 0.98 * 300


def test_gumbel_top_marks_the_exact_number_in_order(spark):
    scored = spark.range(3000).selectExpr("id doc_id", "id % 10 / 10.0D importance")
    for count in (0, 1, 777, 3000):
        rows = importance.gumbel_top(scored, count, sharpness=1.0).collect()
        kept = [r.key for r in rows if r.kept]
        assert len(rows) == 3000 and len(kept) == count
        assert not kept or count == 3000 or min(kept) >= max(r.key for r in rows if not r.kept)


def test_pipeline_stages_on_small_tables(spark, scratch_dir):
    item, base = prose(30), prose(80)
    texts = [" ".join(base), " ".join(edited(base, 1)), " ".join(prose(50) + item), "mail me at a.b@c.de " + " ".join(prose(40)), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    seen = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, scratch_dir)
        assert seen.columns == docs.columns
    left = {r.doc_id: r for r in seen.collect()}
    assert sorted(left) == [0, 3, 4, 5]
    assert left[3].text.startswith("mail me at <email> ") and left[3].n_chars == len(left[3].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {0, 3, 4, 5}


def test_licence_notices_close_behind_each_other_all_count(spark):
    notice = "Licensed under CC BY"
    texts = [notice, f"{notice}\n{notice}", "word " * 30 + f"{notice}. " * 6]
    found = licences.licence_spans(table(spark, texts)).where("label = 'cc'").collect()
    assert sorted((r.doc_id, r.first_word) for r in found) == [(0, 0), (1, 0), (1, 4), *((2, 30 + 4 * i) for i in range(6))]
