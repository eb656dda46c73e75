"""Licence notices in documents, found by diagonal voting.

Every run of `gram` words of every document is joined with the places where templates have the same
run. A match votes for the diagonal document place minus template place; a notice copied word for word
puts all its votes on one diagonal, one with words added or left out on a few neighbouring ones. Those
are merged and a span counts when it covers enough of its template in about the template's length.

Null texts count as empty and have no words and no labels. Documents that share a doc_id give one row,
with the largest word count and all their places. An empty table gives no rows. Columns other than
doc_id and text are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.words import shingle_hashes, text_slices, word_hashes
from aurum.sources.tables import read_table

GRAM = 2
GAP = 4  # words added or left out between two parts of one notice
LEAST_COVER = 0.7
LONGEST_SPAN = 1.5


@dataclass(frozen=True)
class Template:
    """A notice to look for. An exact one counts only where all its words stand on end."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)

# Opening sentences and usual one-line notices of widespread licences.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mit", "Released under the MIT License"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc", "licensed under a Creative Commons Attribution"),
    Template("cc", "Licensed under CC BY"),
)


def word_grams(docs: DataFrame, size: int = GRAM) -> DataFrame:
    """Per document its word count and the hashes of all runs of `size` words in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                words = word_hashes(texts)
                grams = shingle_hashes(words, size, short=False)
                runs = pa.ListArray.from_arrays(pa.array(grams.first.astype(np.int32)), pa.array(grams.hashes.view(np.int64)))
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), pa.array(words.counts()), runs], names=["doc_id", "n_words", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, grams array<long>")


def template_grams(spark: SparkSession, templates: Sequence[Template], size: int = GRAM) -> DataFrame:
    """One row for each place of each template; as many as the templates have words."""
    rows = []
    for number, template in enumerate(templates):
        grams = shingle_hashes(word_hashes(pa.array([template.text])), size, short=False).hashes.view(np.int64).tolist()
        rows += [(gram, number, template.label, template.exact, place, len(grams)) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, at int, n_grams int")


def licence_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Spans of the templates: doc_id, n_words, label, exact, first_word, last_word, cover.

    A document without any has one row with a null label.
    """
    size, by_template = GRAM, ["doc_id", "template", "label", "exact", "n_grams"]
    hits = (
        word_grams(docs, size)
        .select("doc_id", "n_words", F.posexplode_outer("grams").alias("place", "gram"))
        .join(F.broadcast(template_grams(docs.sparkSession, templates, size)), "gram", "left")
        .where("template is not null or place is null or place = 0")  # the first place stands for the document
    )
    diagonals = hits.groupBy(*by_template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("at").alias("covered")
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    # A diagonal that covers its template is a notice by itself; notices may stand close behind each other.
    whole = F.size(F.array_distinct("covered")) == F.col("n_grams")
    far = F.col("exact") | whole | F.lag(whole).over(along) | (F.col("diagonal") - F.lag("diagonal").over(along) > GAP)
    merged = (
        diagonals.withColumn("begins", F.coalesce(far, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(along))
        .groupBy(*by_template, "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("first").alias("first_word"),
            (F.max("last") + size - 1).alias("last_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n_covered"),
        )
        .withColumn("cover", F.col("n_covered") / F.col("n_grams"))
    )
    length = F.col("last_word") - F.col("first_word") + 1
    holds = F.when(F.col("exact"), F.col("cover") == 1).otherwise(
        (F.col("cover") >= LEAST_COVER) & (length <= LONGEST_SPAN * (F.col("n_grams") + size - 1))
    )
    found = [F.when(holds, F.col(name)).alias(name) for name in ("label", "exact", "first_word", "last_word", "cover")]
    return merged.select("doc_id", "n_words", *found)


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, the places of the base phrases and the labels of all notices found."""
    base = F.col("exact")
    labels = lambda rows: F.array_join(F.array_sort(F.collect_set(rows)), ",")
    return (
        licence_spans(read_table(spark, sf_dir, "documents"))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
            labels(F.when(base, F.col("label"))).alias("base_labels"),
            labels(F.col("label")).alias("labels"),
            F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        )
    )
