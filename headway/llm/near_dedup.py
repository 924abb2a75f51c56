"""Near-duplicate documents by SimHash fingerprints at most 2 bits apart.

Candidates: a 64-bit fingerprint is cut into three segments.  Of two differing
bits, one segment is free, and the next one differs in at most 2 bits, so both
fingerprints have a key in common that joins the one exactly and a Golay
codeword near the other.  Only fingerprints that share a key go on.

Check: two fingerprints are at most 2 bits apart just when some word is at most
1 bit from both.  Each candidate is put under the 65 words at most 1 bit from
it; those that meet under a word are linked to the smallest of them.  A word has
no more than 65 members, so the work is in proportion to the candidates, however
many near copies there are.

Components: labels spread along the links and jump to their label's own label
until nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headway.llm.golay import near_codewords
from headway.llm.tables import read_table, stored, stored_with_row_id, with_row_id

SHINGLE_WORDS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))
"""First bit and length of each part of a fingerprint."""


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit b is set if more than half of the shingles' XXH64 hashes (seed 42) have it.

    Words are what ASCII white space separates, with A-Z in lower case.  A text with
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    starts = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*starts))), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str) -> Column:
    """The text's SimHash as a signed 64-bit number.  Null counts as empty."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([simhash((x or "").encode("utf-8", "replace")) for x in t], dtype="int64")

    return prints(text)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array(batch.column(0), np.int64)
        segments = [(prints >> at) & ((1 << bits) - 1) for at, bits in SEGMENTS]
        for k, exact in enumerate(segments):
            codes, counts = near_codewords(segments[(k + 1) % len(segments)])
            used = np.arange(codes.shape[1]) < counts[:, None]
            keys = ((exact * len(segments) + k) << 12)[:, None] | codes
            yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.array(np.repeat(prints, counts))], ["key", "print"])


def _within_one_bit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flips = np.r_[np.int64(0), np.left_shift(np.int64(1), np.arange(64))]
    for batch in batches:
        prints = np.array(batch.column(0), np.int64)
        for at in range(0, len(prints), 10_000):
            part = prints[at : at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array((part[:, None] ^ flips).ravel()), pa.array(np.repeat(part, 65))], ["middle", "print"])


def links(prints: DataFrame) -> DataFrame:
    """(a, b): distinct fingerprints (column ``print``), linked so that all within 2 bits of each other are connected."""
    keys = stored(prints.mapInArrow(_keys, "key long, print long"), "fuzzy_keys")
    shared = keys.groupBy("key").agg(F.min("print").alias("a"), F.max("print").alias("b")).filter("a <> b").select("key")
    candidates = keys.join(stored(shared, "shared_keys"), "key", "left_semi").select("print").distinct()
    met = candidates.mapInArrow(_within_one_bit, "middle long, print long").groupBy("middle").agg(F.collect_list("print").alias("prints"))
    met = met.filter(F.size("prints") > 1).select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
    return met.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links: the smallest node it is connected to."""
    both = stored(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        seen = Observation()
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).withColumn("next", F.least("component", "near"))
        spread = spread.observe(seen, F.count_if(F.col("next") < F.col("component")).alias("changed"))
        labels = stored(spread.select("node", F.col("next").alias("component")), "labels")
        if not seen.get["changed"]:
            return labels
        further = labels.select(F.col("node").alias("of"), F.col("component").alias("further"))
        labels = stored(labels.join(further, F.col("component") == F.col("of")).select("node", F.col("further").alias("component")), "labels")


def near_duplicate_groups(docs: DataFrame, row: str) -> DataFrame:
    """(row, doc_id, print, first_id, first_row) for each document: the smallest doc_id of its group,
    and the one row that stays, which is the first of those with that id.  A null id counts as larger than any other."""
    prints = stored(docs.select(F.col(row).alias("row"), "doc_id", fingerprint("text").alias("print")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    distinct = stored(prints.groupBy("print").agg(first), "distinct_fingerprints")
    labels = components(links(distinct.select("print"))).withColumnRenamed("node", "print")
    labelled = stored(distinct.join(labels, "print", "left").withColumn("component", F.coalesce("component", "print")), "labelled")
    firsts = stored(labelled.groupBy("component").agg(F.min("first").alias("first")), "group_firsts")
    groups = labelled.select("print", "component").join(firsts, "component")
    groups = stored(groups.select("print", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row")), "groups")
    return prints.join(groups, "print")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The one document of each group that stays, with all its columns.

    Only the numbers of those that go are looked up, so texts need not be sorted.
    """
    numbered, row = stored_with_row_id(docs, "numbered_documents")
    gone = near_duplicate_groups(numbered, row).filter("row <> first_row").select(F.col("row").alias(row))
    return numbered.join(stored(gone, "near_duplicates"), row, "left_anti").drop(row)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(*with_row_id(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))
