"""License phrases and notices in texts, found by votes on diagonals.

Every pair of neighbouring words of every text is hashed and joined with the pairs of
the templates.  A hit at word d of the text and word t of the template votes for the
diagonal d - t, the place where the template would begin.  A phrase stands in the text
where all its pairs vote for one diagonal.  A notice may have lost or gained words, so
diagonals a few words apart are merged.  The hits of such a span are then aligned with the
notice, and it counts if enough of its pairs stand in the text in their order.  The score is
the share found of the best phrase or notice, and 0 without any.

Null texts count as empty.  Each row is judged on its own, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stay_analytics.llm.documents import read_documents
from stay_analytics.llm.words import ALPHANUMERIC, gram_hashes, hashed_words, whole_grams

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# First sentences of notices that stand in source files.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except "
    "in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}
GRAM = 2
# Diagonals at most this many words apart may belong to one edited notice.
NEAR = 4
MIN_FOUND = 0.6
WIDTH = 64  # more than the positions of any template


def _template_positions() -> list[tuple[int, int, str, bool, int, int]]:
    """(gram, template, label, is_phrase, position, pairs) for every pair of every template."""
    texts = [*PHRASES, *NOTICES]
    labels = [*PHRASES.values(), *NOTICES.values()]
    out = []
    for block in hashed_words(pa.array(texts), ALPHANUMERIC, lower=True):
        grams = gram_hashes(block.hashes, GRAM).view(np.int64)
        rows, places = whole_grams(block.rows, GRAM)
        for row, place in zip(rows.tolist(), places.tolist(), strict=True):
            i, pairs = block.first + row, int(block.rows[row + 1] - block.rows[row]) - GRAM + 1
            out.append((int(grams[place]), i, labels[i], i < len(PHRASES),
                        place - int(block.rows[row]), pairs))
    return out


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word pair, and one with the word count for each text."""
    for batch in batches:
        rows, ids = batch["row"].to_numpy(), batch["doc_id"]
        for block in hashed_words(batch["text"], ALPHANUMERIC, lower=True):
            grams = gram_hashes(block.hashes, GRAM).view(np.int64)
            row, place = whole_grams(block.rows, GRAM)
            counts = np.diff(block.rows)
            n = len(counts)
            yield pa.record_batch([
                pa.array(rows[block.first:block.first + n]), ids[block.first:block.first + n],
                pa.array(counts), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())],
                ["row", "doc_id", "n_words", "place", "gram"])
            if len(place):
                yield pa.record_batch([
                    pa.array(rows[block.first + row]), pa.nulls(len(row), pa.int64()),
                    pa.nulls(len(row), pa.int64()), pa.array(place - block.rows[row]),
                    pa.array(grams[place])], ["row", "doc_id", "n_words", "place", "gram"])


def aligned_pairs(hits: np.ndarray) -> int:
    """How many pairs of a notice stand in the text in their order, from sorted place * WIDTH + position.

    Each position counts once, and neighbouring hits lie at most ``NEAR`` diagonals apart.
    """
    best: dict[int, tuple[int, int]] = {}  # position: (pairs up to it, diagonal)
    most = 0
    for hit in hits.tolist():
        place, position = divmod(hit, WIDTH)
        diagonal = place - position
        near = [n for p, (n, d) in best.items() if p < position and abs(d - diagonal) <= NEAR]
        n, old = 1 + max(near, default=0), best.get(position, (0, diagonal))
        if n >= old[0] or abs(old[1] - diagonal) > NEAR:
            best[position] = n, diagonal
        most = max(most, n)
    return most


def _aligned(hits: pd.Series) -> pd.Series:
    return hits.map(lambda x: 0 if x is None else aligned_pairs(x))


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places) with places as (start, label, is_phrase, found share)."""
    # A few hundred rows, written above: small enough to send to every task.
    templates = F.broadcast(docs.sparkSession.createDataFrame(
        _template_positions(), "gram long, template int, label string, is_phrase boolean, "
                               "position long, pairs long"))
    words = docs.select(F.monotonically_increasing_id().alias("row"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _word_pairs, "row long, doc_id long, n_words long, place long, gram long")
    hits = (words.join(templates, "gram", "left")
            .where(F.col("template").isNotNull() | F.col("n_words").isNotNull())
            .withColumn("diagonal", F.col("place") - F.col("position")).repartition("row"))
    # All that follows needs the rows of a text together and keeps this partitioning.
    votes = hits.groupBy("row", "template", "diagonal").agg(
        F.collect_list(F.col("place") * WIDTH + F.col("position")).alias("hits"), F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("is_phrase").alias("is_phrase"), F.first("pairs").alias("pairs"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(
        F.col("is_phrase"), 0).otherwise(NEAR)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy("row", "template", "span").agg(
                 F.min("diagonal").alias("start"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
                 F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                 F.first("label").alias("label"), F.first("is_phrase").alias("is_phrase"),
                 F.first("pairs").alias("pairs")))
    # Most spans have too few hits to be a notice and need no alignment.
    enough = ~F.col("is_phrase") & (F.size("hits") >= MIN_FOUND * F.col("pairs"))
    spans = spans.withColumn(
        "aligned", F.pandas_udf(_aligned, "long")(F.when(enough, F.col("hits"))))
    found = F.when(F.col("is_phrase"), F.size("hits")).otherwise(F.col("aligned")) / F.col("pairs")
    holds = F.when(F.col("is_phrase"), found == 1).otherwise(found >= MIN_FOUND)
    place = F.struct(F.greatest("start", F.lit(0)).alias("start"), "label", "is_phrase",
                     found.alias("found"))
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.collect_list(F.when(holds, place)).alias("places")).drop("row")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the license phrases, labels and a score, per document."""
    found = find_licenses(read_documents(spark, data_dir))
    phrases = F.filter("places", lambda p: p["is_phrase"])
    starts = F.transform(phrases, lambda p: p["start"])
    label = lambda places: F.array_join(F.array_sort(F.array_distinct(
        F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        label(phrases).alias("base_labels"), label(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["found"])), F.lit(0.0))
        .alias("score"))
