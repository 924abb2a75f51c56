"""Drop lines that many documents share.

Line hashes are kept in sorted runs, each a table of (hash, number of documents).
A new batch is merge-anti-joined with the lines already known to be common, and
what remains of it becomes a run of its own.  Runs of one level are merged into
one of the next level when there are enough of them, so that few runs have to be
read however many batches came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.exact_dedup import text_digest
from headway.llm.tables import free_name, read_table, stored, stored_with_row_id

MIN_DOCUMENTS = 10
BATCHES = 4
RUNS_TO_MERGE = 3
KEY = ["high", "low"]


class LineRuns:
    """Levels of sorted runs of (high, low, documents): 128-bit line hashes with the
    number of documents that hold the line."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, runs_to_merge: int = RUNS_TO_MERGE):
        self.min_documents, self.runs_to_merge = min_documents, runs_to_merge
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for r in runs[1:]:
            rows = rows.unionAll(r)
        return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame | None:
        """The lines in at least ``min_documents`` documents so far."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).filter(F.col("documents") >= self.min_documents).select(*KEY) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one (high, low) row for each document and distinct line of it."""
        known = self.common()
        counts = lines.groupBy(*KEY).agg(F.count("*").alias("documents"))
        if known is not None:
            # common lines stay common: what a later batch adds to their count changes nothing
            counts = counts.join(known.hint("merge"), KEY, "left_anti")
        self._keep(0, counts)

    def _keep(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), f"line_run_{level}"))
        if len(self.levels[level]) >= self.runs_to_merge:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._keep(level + 1, merged)


def document_lines(docs: DataFrame, row: str) -> DataFrame:
    """(row, place, first, high, low) for each line that can be dropped.

    A line's key is the line without ASCII white space at its ends and with A-Z in
    lower case; lines with an empty key are never dropped.  ``first`` marks the
    first line of each key in a document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, firsts, digests = [], [], [], []
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, seen = (text.as_buffer().to_pybytes() if text.is_valid else b""), set()
                for place, line in enumerate(data.split(b"\n")):
                    if key := line.strip().lower():
                        digest = xxhash.xxh3_128_digest(key)
                        rows.append(row_id)
                        places.append(place)
                        firsts.append(digest not in seen)
                        digests.append(digest)
                        seen.add(digest)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(places, pa.int32()), pa.array(firsts, pa.bool_()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                ["row", "place", "first", *KEY],
            )

    return docs.select(row, "text").mapInArrow(cut, "row long, place int, first boolean, high long, low long")


def distinct_texts(docs: DataFrame, row: str) -> DataFrame:
    """(row) of one document for each different text."""
    return docs.groupBy(text_digest(F.col("text"))).agg(F.min(row).alias("row")).select("row")


def lines_that_stay(gone: str) -> Column:
    """Flags of a text's lines up to the last that goes, from the sorted places of those that go."""
    before = F.slice(F.concat(F.array(F.lit(-1)), gone), F.lit(1), F.size(gone))
    return F.flatten(F.zip_with(gone, before, lambda place, last: F.array_append(F.array_repeat(F.lit(True), place - last - 1), F.lit(False))))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES, count_copies: bool = True) -> DataFrame:
    """Take out all lines whose key is in at least ``min_documents`` documents.

    ``docs`` is taken in ``batches`` stretches.  Returns its columns with ``text``
    replaced by the lines that stay (a null text becomes empty), and ``n_lines`` and
    ``n_dropped``.  Every row counts as a document, also one
    that repeats another, unless ``count_copies`` is off: equal texts then count once.
    """
    n_lines, n_dropped = (free_name(docs, c) for c in ("n_lines", "n_dropped"))
    numbered, row = stored_with_row_id(docs, "numbered_documents")
    lines = stored(document_lines(numbered, row).withColumn("part", F.spark_partition_id()), "lines")
    counted = lines.filter("first")
    if not count_copies:
        counted = counted.join(stored(distinct_texts(numbered, row), "distinct_texts"), "row", "left_semi")
    parts, runs = 1 + (lines.agg(F.max("part")).first()[0] or 0), LineRuns(min_documents)
    for k in range(min(batches, parts)):
        stretch = (F.col("part") >= k * parts // min(batches, parts)) & (F.col("part") < (k + 1) * parts // min(batches, parts))
        runs.add(counted.filter(stretch))
    common = stored(runs.common(), "common_lines")
    gone = lines.join(common, KEY).groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("gone"))
    gone = stored(gone.select("row", F.size("gone").alias("n_gone"), lines_that_stay("gone").alias("stay")), "dropped_lines")
    of_row, n_gone, stay = (free_name(numbered, c) for c in ("of_row", "n_gone", "stay"))
    found = numbered.join(gone.toDF(of_row, n_gone, stay).hint("merge"), F.col(row) == F.col(of_row), "left")
    every = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    marked = F.zip_with(every, stay, lambda line, stays: F.when(F.coalesce(stays, F.lit(True)), line))
    kept = F.array_join(marked, "\n")  # which leaves out nulls
    text = F.when(F.col(of_row).isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)
    found = found.withColumns({n_lines: F.size(every).cast("long"), n_dropped: F.coalesce(n_gone, F.lit(0)).cast("long")})
    return found.withColumn("text", text).drop(row, of_row, n_gone, stay)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def keep_own_lines(docs: DataFrame) -> DataFrame:
    """The documents without their common lines, with the same columns as before.

    Copies of a text count as one document: a text that is merely copied often keeps
    its lines, so that one of the copies can stay whole later.
    """
    found = drop_common_lines(docs, count_copies=False)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
