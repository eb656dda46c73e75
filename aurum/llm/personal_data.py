"""Personal data in documents: fixed forms, and identifiers learnt from their contexts.

Addresses, card and phone numbers are found by their form. They and long hexadecimal keys are the seeds
of a bootstrap: what stands before seeds becomes a pattern, be it a name with a sign, as in `token =`, or the
last two or three words, as in `passport number`. Patterns and the identifier-like strings found behind them
make up a graph, and scores go round it. A pattern is as good as the share of its strings
that count as identifiers; a string is as good as its best pattern. Strings that end above a bound are
added as spans of kind `found`, wherever they stand. All steps are DataFrame operations.

Positions count code points from 0, ends exclusive. Null and empty texts have no spans. Rows that share
a doc_id keep a row each; what the bootstrap adds to one is added to all of them. An empty table gives no
rows. Columns other than doc_id and text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.session import work_folder
from aurum.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "found"
ROUNDS = 3
LEAST_STRINGS = 5  # different strings a pattern needs to count
LEAST_SCORE = 0.5

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# The look-behinds begin a match only where a run of its characters begins, which keeps long runs linear.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = r"[^\s\"'=:,;()<>\[\]{}|]"
IDENTIFIER = rf"(?<!{_PART})(?={_PART}*[0-9]){_PART}{{8,}}+"
SEED_KEY = "^(?=.*[a-f])(?=.*[0-9])[0-9a-f]{16,}$"
BEFORE_LENGTH = 80
NAMED = r"(\p{L}+\s?[=:#]\s?[\"']?)$"  # the word that names a string and the signs between them
LAST_WORDS = r"(?<!\p{{L}})(\p{{L}}+(?:\s+\p{{L}}+){{{0}}})\s?[=:#]?\s?[\"'(]?$"
PLAIN_WORDS = (2, 3)  # a single word without a sign stands before too many things

SPAN = "array<struct<kind: string, start: int, end: int>>"
MATCH = "start: int, end: int, value: string, before: string"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right is doubled, less 9 above 9; the sum must end in 0."""
    digits = F.split(F.reverse(_digits(value)), "")

    def worth(digit: Column, place: Column) -> Column:
        number = digit.cast("int") * (1 + place % 2)
        return F.when(number > 9, number - 9).otherwise(number)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)){3}$"),
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The array cut into about as many blocks as a block has items, which keeps work on neighbours short in long arrays."""

    def cut(every: Column) -> Column:
        length = F.greatest(F.ceil(F.sqrt(F.size(every))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), length), lambda start: F.slice(every, start, length))

    return _let(items, cut)


def matches(text: Column, pattern: str) -> Column:
    """All matches in order with their places and the BEFORE_LENGTH characters before: start, end, value, before.

    Places are summed up within blocks, then the blocks are moved to where they belong.
    """
    none = F.from_json(F.lit("[]"), f"array<struct<{MATCH}>>")

    def place(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        match = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), F.right(step["gap"], F.lit(BEFORE_LENGTH)).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["all"], F.array(match)).alias("all"))

    def move(so_far: Column, block: Column) -> Column:
        moved = F.transform(
            block["all"],
            lambda match: F.struct(
                (match["start"] + so_far["at"]).alias("start"), (match["end"] + so_far["at"]).alias("end"), match["value"].alias("value"), match["before"].alias("before")
            ),
        )
        return F.struct((so_far["at"] + block["at"]).alias("at"), F.concat(so_far["all"], F.array(moved)).alias("all"))

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        steps = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        blocks = F.transform(_blocks(steps), lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("all")), place))
        start = F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("all"))
        return F.when(F.size(values) > 0, F.aggregate(blocks, start, move, lambda done: F.flatten(done["all"]))).otherwise(none)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _patterns(before: Column) -> Column:
    """Patterns that the words before a string form: its name with a sign, and the last two and three words."""
    named = F.regexp_extract(before, NAMED, 1)
    plain = [F.regexp_extract(before, LAST_WORDS.format(count - 1), 1) for count in PLAIN_WORDS]
    texts = F.array(F.regexp_replace(named, r"\s", ""), *[F.regexp_replace(words, r"\s+", " ") for words in plain])
    return F.transform(F.filter(texts, lambda words: words != ""), lambda words: F.xxhash64(F.lower(words)))


def _outside(found: Column, spans: Column) -> Column:
    """The matches that overlap none of the spans."""

    def outside(blocks: Column) -> Column:
        overlap = lambda one, other: (one["start"] < other["end"]) & (other["start"] < one["end"])
        return F.filter(found, lambda match: ~F.exists(blocks, lambda block: overlap(block, match) & F.exists(block["spans"], lambda span: overlap(span, match))))

    places = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"))))
    bounds = lambda block: F.struct(block[0]["start"].alias("start"), F.array_max(block["end"]).alias("end"), block.alias("spans"))
    return F.when(F.size(spans) > 0, _let(F.transform(_blocks(places), bounds), outside)).otherwise(found)


def base_spans(docs: DataFrame) -> DataFrame:
    """Spans of the fixed forms and all strings that may be identifiers: doc_id, spans, strings."""
    text = F.col("text")
    none = F.from_json(F.lit("[]"), f"array<struct<kind: string, {MATCH}>>")

    def fixed(kind: str) -> Column:
        kept = F.filter(matches(text, PATTERNS[kind]), lambda match: CHECKS[kind](match["value"]))
        fields = ("start", "end", "value", "before")
        return F.transform(kept, lambda match: F.struct(F.lit(kind).alias("kind"), *[match[name].alias(name) for name in fields]))

    def strings(found: Column, is_base: bool) -> Column:
        return F.transform(
            found,
            lambda match: F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.xxhash64(match["value"]).alias("string"),
                _patterns(match["before"]).alias("patterns"),
                F.lit(is_base).alias("in_base"),
                (F.lit(is_base) | match["value"].rlike(SEED_KEY)).alias("seed"),
            ),
        )

    has_digit = text.rlike("[0-9]")
    worth_reading = {"email": F.contains(text, F.lit("@")), "ip": has_digit, "card": has_digit, "phone": F.contains(text, F.lit("+"))}
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.concat(*[F.when(worth_reading[kind], fixed(kind)).otherwise(none) for kind in KINDS]).alias("base"),
        F.when(has_digit, matches(text, IDENTIFIER)).otherwise(F.from_json(F.lit("[]"), f"array<struct<{MATCH}>>")).alias("others"),
    )
    return found.select(
        "doc_id",
        F.transform("base", lambda match: F.struct(match["kind"].alias("kind"), match["start"].alias("start"), match["end"].alias("end"))).alias("spans"),
        F.concat(strings(F.col("base"), True), strings(_outside(F.col("others"), F.col("base")), False)).alias("strings"),
    )


def learn_strings(strings: DataFrame, rounds: int = ROUNDS, least_strings: int = LEAST_STRINGS) -> DataFrame:
    """Score the graph of patterns and strings: string, score.

    `strings` has a row for each place: string, patterns, seed. Repeats of a pair count once.
    """
    seeds = strings.groupBy("string").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    edges = strings.select(F.explode("patterns").alias("pattern"), "string").distinct()
    scores = seeds.withColumnRenamed("seed", "score")
    for _ in range(rounds):
        patterns = (
            edges.join(scores, "string")
            .groupBy("pattern")
            .agg(F.avg("score").alias("worth"), F.count("*").alias("strings"))
            .where(F.col("strings") >= least_strings)
        )
        best = edges.join(patterns, "pattern").groupBy("string").agg(F.max("worth").alias("worth"))
        scores = seeds.join(best, "string", "left").select("string", F.greatest("seed", "worth").alias("score"))
    return scores


def personal_data(docs: DataFrame, folder: str, least_score: float = LEAST_SCORE) -> DataFrame:
    """Spans of every document: doc_id, base (the fixed forms) and spans (with those found by context).

    The texts are read once; what was found in them is kept in `folder` for the bootstrap.
    """
    base_spans(docs).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    strings = found.select("doc_id", F.inline("strings"))
    known = learn_strings(strings).where(F.col("score") >= least_score).select("string")
    added = (
        strings.where("not in_base")
        .join(known, "string", "left_semi")
        .select("doc_id", F.struct(F.lit(FOUND).alias("kind"), "start", "end").alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("added"))
    )
    none = F.from_json(F.lit("[]"), SPAN)
    return found.join(added, "doc_id", "left").select(
        "doc_id", F.col("spans").alias("base"), F.concat("spans", F.array_sort(F.coalesce("added", none))).alias("spans")
    )


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, as in `<email>`.

    Spans that overlap are replaced together by the kind of the first. Columns stay as they are, with
    n_chars, if there, counted anew.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("_found_in"), F.col("spans").alias("_spans")).dropDuplicates(["_found_in"])
    ordered = F.array_sort(F.transform("_spans", lambda span: F.struct(span["start"], span["end"], span["kind"])))
    text = F.col("text")

    def replace(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.concat(done["parts"], F.array(before, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(ordered, start, replace, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    joined = docs.join(spans, docs["doc_id"] == spans["_found_in"], "left").withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many spans of each fixed form it has, their digest and all its spans."""
    found = personal_data(read_table(spark, sf_dir, "documents"), work_folder(spark, "personal-data"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
