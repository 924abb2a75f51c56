"""How quality filters interact: what each removes alone, in any order, and on average.

One pass over the bytes of a text (``spans``) counts its words, capitals, code points
and symbols; the words found go into a hash table that compares bytes, which counts the
different ones.  A text then is the set of filters that it fails.  Everything about
orders of filters follows from how many documents fail which set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from headway.llm.exact_dedup import text_digest
from headway.llm.spans import CAPITAL, POINT, SYMBOL, Words, find_words, mixed, text_groups
from headway.llm.tables import read_table

FILTERS = "ABCDE"
"""A few words, B repeated words, C capitals, D symbols, E copy of an earlier document."""
MIN_WORDS = 100
MIN_DISTINCT = 80
MOST_CAPITALS = 10
"""Per cent of the words, and of the code points."""


def distinct_words(words: Words, texts: int) -> np.ndarray:
    """Number of different words in each text.

    Words of all texts enter one table with open addressing; a word that meets another
    one moves on, unless both are of one text and have the same bytes.
    """
    hashes = mixed(words.hashes() + words.text.astype(np.uint64))
    mask = np.uint64((1 << (2 * len(hashes)).bit_length()) - 1)
    table = np.full(int(mask) + 1, -1)
    todo = np.arange(len(hashes))
    while len(todo):
        slots = (hashes[todo] & mask).astype(np.intp)
        free = table[slots] < 0
        table[slots[free]] = todo[free]
        there = table[slots]
        same = words.text[there] == words.text[todo]
        same[same] = words.equal(there[same], todo[same])
        todo = todo[~same]
        hashes[todo] += np.uint64(1)
    return np.bincount(words.text[table[table >= 0]], minlength=texts)


def text_counts(texts: list) -> np.ndarray:
    """(words, distinct words, capitals, code points, symbols) of each UTF-8 text."""
    words = find_words(texts)
    seen = np.array([np.bincount(words.events[a : b - 1], minlength=32) for a, b in zip(words.bounds, words.bounds[1:])])
    has = lambda event: seen[:, (np.arange(32) & event) > 0].sum(axis=1)
    n_words = np.bincount(words.text, minlength=len(texts))
    return np.column_stack([n_words, distinct_words(words, len(texts)), has(CAPITAL), has(POINT), has(SYMBOL)])


def with_text_counts(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` other than ``text``, and n_words, n_distinct, n_capitals, n_points, n_symbols."""
    kept = [f for f in docs.schema if f.name != "text"]
    counts = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]
    names = [f.name for f in kept] + counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_counts(group) for group in text_groups(batch.column(batch.num_columns - 1))]
            columns = np.concatenate(found or [np.empty((0, 5), np.int64)]).astype(np.int64).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c.copy()) for c in columns)], names)

    schema = StructType([*kept, *(StructField(c, LongType()) for c in counts)])
    return docs.select(*names[: len(kept)], "text").mapInArrow(count, schema)


def failed_filters() -> Column:
    """Bits of the filters A to D that a text with these counts fails."""
    fails = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"),
        100 * F.col("n_capitals") > MOST_CAPITALS * F.col("n_points"),
        F.col("n_symbols") > 0,
    ]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, n_good, n_toxic): documents of each language by the set of filters they fail.

    A document fails E if another one with a smaller id has the same text; a null id
    counts as larger than any other.  A document with several labels counts as good (or
    toxic) if one of them says so.  Copies are counted by text and id before they meet.
    """
    found = with_text_counts(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_digest(F.col("text")).alias("digest"), "text"))
    found = found.select("doc_id", "part", "digest", failed_filters().alias("fails"))
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")))
    found = found.join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"])
    kind, place = ["digest", "part", "fails", "quality", "toxic"], F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    by_id = found.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    by_kind = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    # A text has few kinds: one for each language and label that its copies have.
    first = F.col("first.place").eqNullSafe(F.min("first.place").over(Window.partitionBy("digest")))
    by_kind = by_kind.withColumn("n_first", F.when(first, F.col("first.n")).otherwise(0))
    halves = F.array(F.struct(F.col("fails"), F.col("n_first").alias("n")), F.struct((F.col("fails") + (1 << 4)).alias("fails"), (F.col("n") - F.col("n_first")).alias("n")))
    rows = by_kind.select("part", "quality", "toxic", F.explode(halves).alias("half")).select("part", "quality", "toxic", "half.*")
    return rows.groupBy("part", "fails").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).alias(f"n_{name}") for c, name in (("quality", "good"), ("toxic", "toxic"))))


def filter_orders(sets: DataFrame) -> DataFrame:
    """What each step of every order of the filters removes, from ``failure_sets``.

    Every order meets the few sets of each part, not the documents.  A document that fails
    m filters is removed by each of them in one m-th of all orders, which gives ``shapley``.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = F.array(*(F.struct(F.lit(o).alias("filter_order"), F.lit(s + 1).alias("step"), F.lit(1 << FILTERS.index(o[s])).alias("own"),
                               F.lit(sum(1 << FILTERS.index(f) for f in o[:s])).alias("earlier")) for o in orders for s in range(len(FILTERS))))
    rows = sets.withColumn("at", F.explode(steps)).select("*", "at.*")
    fails, own, earlier = F.col("fails"), F.col("own"), F.col("earlier")
    here, before = fails.bitwiseAND(own) > 0, fails.bitwiseAND(earlier) > 0
    total = lambda which, of="n": F.sum(F.when(which, F.col(of)).otherwise(0))
    removed = here & ~before
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~here & ~before).alias("kept"), total(removed).alias("removed"), total(here & before).alias("redundant"), total(fails == own).alias("unique_fails"),
        total(removed, "n_good").alias("good_lost"), total(removed, "n_toxic").alias("toxic_lost"),
        F.sum(F.when(here, F.col("n") * F.expr(f"{len(orders)} div bit_count(fails)")).otherwise(0)).cast("long").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, one row for each language, order of filters and step."""
    return filter_orders(failure_sets(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
