"""Word hashing, token files, pieces, shards and main text on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest


from aurum.llm import main_text, pieces, shuffled_shards, token_files, words

TEXTS = [
    "Hello the world's  end, don't!\nNew line",
    None,
    "",
    " ",
    "   leading and trailing  ",
    "naïve café ÉCOLE 12½ ³ straße",
    "x" * 5000,
    "<|endoftext|> is plain text here",
    "İstanbul 한글 🙂 é 　 \x1c \x00",
    "Hello the world's  end, don't!\nNew line",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "clash", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot string, ids int").repartition(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def random_texts(count=400):
    draw = random.Random(4)
    parts = ["the", "tion", " ", "  ", "a", "aa", "'s", "É", "ß", "\n", "9", "!?", "　", "▁", "ing", "€"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 25))) for _ in range(count)]


def test_word_hashes_follow_the_word_pattern():
    texts = ["The the THE", None, "", "a-b a_b", "É é ä9", "end", "end of text"]
    found = words.word_hashes(pa.array(texts))
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert found.counts().tolist() == [len(s) for s in split]
    by_word = {}
    for word, value in zip(sum(split, []), found.hashes.tolist()):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_shingles_stay_within_a_text():
    found = words.shingle_hashes(words.word_hashes(pa.array(["a b c d e f", "a b", "", "a b c d e"])), 5)
    assert found.counts().tolist() == [2, 1, 0, 1]
    assert found.hashes[0] == found.hashes[3]
    assert words.shingle_hashes(words.word_hashes(pa.array(["a b"])), 5, short=False).counts().tolist() == [0]


def test_wavelet_matrix_answers_like_the_plain_list():
    ids = np.random.default_rng(1).integers(0, 700, 3000)
    _, _, matrix = token_files.open_shard(token_files.pack_shard(np.array([1]), np.array([3000]), ids))
    assert (matrix.decode() == ids).all()
    for at in (0, 511, 512, 2999):
        value = int(ids[at])
        places = np.flatnonzero(ids == value)
        assert matrix.access(at) == value
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 100, 2000) == ((places >= 100) & (places < 2000)).sum()
        assert matrix.find(value, len(places) - 1) == places[-1]
        assert matrix.find(value, len(places)) is None
    assert matrix.count(5000) == 0


def test_text_encoder_equals_the_library():
    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [t or "" for t in TEXTS] + random_texts()
    expected = [code.ids for code in encoder.library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == expected


def test_token_files_round_trip_in_doc_id_order(spark, docs, scratch_dir):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.token_shards(docs, vocabulary, shard_tokens=20).write.parquet(f"{scratch_dir}/shards")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_tokens(spark.read.parquet(f"{scratch_dir}/shards")).collect()}
    library, start, expected = token_files.TextEncoder(vocabulary).library, 0, {}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected[i * 3] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected
    assert token_files.token_shards(empty(spark), vocabulary).count() == 0


def test_pieces_equal_the_library_both_ways(spark, docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), pieces.PieceCodec(model, cached=50)
    for text in [t or "" for t in TEXTS] + random_texts():
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == library.decode(ids.tolist())
    rows = {r.doc_id: r for r in pieces.encode_documents(docs, model, decode=True).collect()}
    assert all(rows[i * 3].ids == library.encode(text or "") for i, text in enumerate(TEXTS))
    assert rows[0].decoded == TEXTS[0]
    assert pieces.encode_documents(empty(spark), model).count() == 0


def test_shards_hold_every_document_once_without_gaps(spark, docs, scratch_dir):
    many = docs.unionByName(spark.range(1000, 1400).selectExpr("id doc_id", "repeat('z', int(id % 90)) text", "'c' slot", "1 ids"))
    shuffled_shards.write_shuffled_shards(many, f"{scratch_dir}/a", shards=4, bucket_bytes=2000)
    rows = spark.read.parquet(f"{scratch_dir}/a").select("shard", "slot", "document.*").toDF("shard", "place", "doc_id", "text", "slot", "ids").collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in many.collect())
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.place for r in own) == list(range(len(own)))
        by_place = [r.doc_id for r in sorted(own, key=lambda r: r.place)]
        assert len(own) > 50 and by_place != sorted(by_place)
    shuffled_shards.write_shuffled_shards(empty(spark), f"{scratch_dir}/b", shards=4)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(5000).select(shuffled_shards.shard_of("id", 9).alias("a"), shuffled_shards.shard_of("id", 10).alias("b"))
    rows = moved.groupBy("a", "b").count().collect()
    assert all(r.b in (r.a, 9) for r in rows)
    assert 350 < sum(r["count"] for r in rows if r.b == 9) < 650


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="no-sidebar">
<header><a href=/>Site</a></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="ad">Buy this now, dear reader!</div>
{}<div id="comments"><p>I like this article a lot, thank you for it.</p></div><form>Mail <input></form><footer>&copy; us</footer>"""


@pytest.mark.parametrize(
    "article, text",
    [
        ("<article><h1>A &amp; B</h1><p><b>Bold.<br><p>One  two\n three</p><p>f<i>ou</i>r&nbsp;five</article>", "A & B Bold. One two three four five"),
        ("<div class=story><h2>Head</h2><p>Long text that goes on and on for a while.<p>And more text of about that length.</div>", "Head Long text that goes on and on for a while. And more text of about that length."),
        ("<article></article>", ""),
        ("<main><p>a<!-- no <p>comment --><p>b<aside>side</aside></main>", "a b"),
    ],
)
def test_main_text_of_pages(article, text):
    assert main_text.main_text(PAGE.format(article)) == text


@pytest.mark.parametrize(
    "html, text",
    [
        ('<div class="layout has-sidebar"><article class="post comments-open"><h1 class="entry-header">Head</h1><p>Text.</article></div>', "Head Text."),
        ('<article><h1 class="header">Head</h1><p>Text.<div class="share">Tell others</div></article>', "Head Text."),
        ("<form><nav>Menu</nav><article><p>Text.</article><div id=comments><article>So true.</article></div></form>", "Text."),
        ("<form><nav>Menu</nav><div><p>Long text that goes on for a while.<p>And more of it.</div><div class=ad>Buy!</div></form>", "Long text that goes on for a while. And more of it."),
        ('<div class="widget"><main><p>Text.</main></div><div class="related"><article>Another story, and a longer one.</article></div>', "Text."),
        ('<main><div class="widget"><article><p>Text.</article></div><div class="comments"><article>So true.</article></div></main>', "Text."),
        ('<article><div class="widget"><p>A text of some length.</div><div class="ad">Buy!</div></article>', "A text of some length."),
        ('<div class="story"><p>A short text.</div><div class="comments"><p>A remark that is longer than the text.</div>', "A short text."),
    ],
)
def test_main_text_within_parts_that_look_like_others(html, text):
    assert main_text.main_text(f"<body>{html}<footer>Us</footer>") == text


def test_main_text_of_odd_pages(spark):
    odd = [None, "", "no markup at all", "<p>open <b>tags", "</div></p>x", "<" * 50, "<article>" * 300 + "deep"]
    pages = spark.createDataFrame([(i, None, html, "x") for i, html in enumerate(odd)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {0: "", 1: "", 2: "no markup at all", 3: "open tags", 4: "x", 5: "<" * 50, 6: "deep"}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<svg-icon>i</svg-icon>", '<title-bar name="a">b</title-bar>', '<svg viewBox="0 0 1 1"/>', "<select-one></select-one>", "<svg\n/>"])
def test_main_text_goes_on_behind_parts_named_like_left_out_ones(part):
    text = main_text.main_text(f"<body><article><p>One two three.</p>{part}<p>Four five six.</p></article></body>")
    assert text.startswith("One two three.") and text.endswith("Four five six.")
