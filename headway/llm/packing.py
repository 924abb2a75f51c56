"""Pack documents into training sequences of fixed length with little padding.

A document longer than a sequence gives whole sequences and a rest.  Rests and
shorter documents stay in one piece.  Their lengths, exact up to 127 tokens and rounded
up by less than a 64th beyond, are a histogram of bounded size, from which
``cutting_stock`` makes a plan.  Every
piece then finds its sequence from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.cutting_stock import plan_patterns
from headway.llm.tables import read_table, running_totals, stored, stored_with_row_id
from headway.llm.tokens import TokenizerIds, WordIds, encoder_for

SEQUENCE = 2048
END_ID = 1

_ENCODERS: dict[str, WordIds | TokenizerIds] = {}


def encoder(path: str) -> WordIds | TokenizerIds:
    """The encoder of this Python worker, which keeps what it has learned between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = encoder_for(path)
    return _ENCODERS[path]


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenize (doc_id, text) and cut each document after every ``sequence`` tokens.

    A document is its text's ids and the end id; a null text counts as empty.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(t.as_py() for t in batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                if with_ids:
                    kept.append(ids.astype(np.int32))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            if with_ids:
                ends = np.cumsum([0, *(r[2] for r in rows)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept) if kept else np.empty(0, np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def planned_size(length: Column, sequence: int) -> Column:
    """``length`` with its seven leading binary digits kept and the rest rounded up."""
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - 7, F.lit(0)))
    return F.least(F.ceil(length / step) * step, F.lit(sequence)).cast("int")


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``sequence`` tokens.

    Sequences are numbered from 0 without gaps; pieces lie in them side by side.
    """
    pieces = pieces.withColumn("size", planned_size(F.col("length"), sequence))
    demand = np.zeros(sequence, np.int64)
    for size, count in pieces.groupBy("size").count().collect():  # one row for each size
        demand[size - 1] = count
    first_rank = np.cumsum(demand) - demand
    begins, per_sequence, first_sequence, sequences, given = [], [], [], 0, first_rank.copy()
    for row, times in plan_patterns(demand, sequence):
        for k in np.flatnonzero(row):
            begins.append(given[k])
            per_sequence.append(row[k])
            first_sequence.append(sequences)
            given[k] += times * row[k]
        sequences += times
    order = np.argsort(begins)
    begins, per_sequence, first_sequence = (np.array(x, np.int64)[order] for x in (begins, per_sequence, first_sequence))

    @F.pandas_udf("long")
    def sequence_of(ranks):
        run = np.searchsorted(begins, ranks, "right") - 1
        return first_sequence[run] + (ranks - begins[run]) // per_sequence[run]

    ranked = running_totals(pieces, ["size", "doc_id", "start"], "ranked_pieces", rank=F.lit(1))
    placed = ranked.withColumn("sequence_id", sequence_of("rank"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("size", "rank")


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack documents: one row for each piece, with its ids if wanted.

    Places are found from lengths alone; the ids move once, to their places.
    """
    pieces = token_pieces(docs, tokenizer, with_ids=with_ids)
    if not with_ids:
        return pack(stored(pieces, "token_pieces"))
    pieces, row = stored_with_row_id(pieces, "token_pieces")
    placed = stored(pack(pieces.drop("ids")), "placed_pieces")
    return placed.hint("merge").join(pieces.select(row, "ids"), row).drop(row)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)
