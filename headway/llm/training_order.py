"""Write a token corpus in training order, as binary shards of fixed stride.

All documents form one stream of tokens, cut into sequences of equal length.  A
keyed permutation gives each sequence its place in the training order without any
sort or table of places.  Sequences are then dealt into ranges of places, and every
range writes its shards from first to last.  Sequence p lies in shard
p // shard_sequences at byte (p % shard_sequences) * stride, so a training run reads
straight on and can resume anywhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.packing import END_ID, encoder, tokenizer_path
from headway.llm.tables import read_table, stored
from headway.session import new_output_dir

SEQUENCE = 1024
SHARD_SEQUENCES = 4096
STRETCH = 1 << 16
"""Tokens that are stored together, at least, before they are cut into sequences."""
ROUNDS = 6
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _round(half: np.ndarray, key: int) -> np.ndarray:
    """Round function: a 64-bit mixer of the half and the round's key."""
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def permuted(places: np.ndarray, count: int, key: int) -> np.ndarray:
    """A bijection of 0 .. count - 1, chosen by ``key``: a Feistel network over the next
    even number of bits, applied again to whatever falls outside."""
    bits = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS).tolist()
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (_round(right, k) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def as_16_bits(ids: np.ndarray) -> np.ndarray:
    """``ids`` as little-endian 16-bit numbers; raises an error if one does not fit."""
    if ids.max(initial=0) >= 1 << 16:
        raise ValueError(f"token id {ids.max()} does not fit the 16 bits of a shard's numbers")
    return ids.astype("<u2")


def token_stream(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(part, begin, tokens, data): stretches of whole documents, each with its end id, as
    compressed 16-bit numbers, and where they begin among the tokens of their part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, begin, part = pa.Codec("zstd", compression_level=1), 0, TaskContext.get().partitionId()
        for batch in batches:
            rows, held, size, left = [], [], 0, batch.num_rows
            for ids in encoder(tokenizer).encode(t.as_py() for t in batch.column(0)):
                held.append(as_16_bits(np.append(ids, END_ID)))
                size, left = size + len(held[-1]), left - 1
                if size >= STRETCH or not left:
                    rows.append((part, begin, size, codec.compress(np.concatenate(held).tobytes(), asbytes=True)))
                    begin, held, size = begin + size, [], 0
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["part", "begin", "tokens", "data"])

    return docs.select("text").mapInArrow(cut, "part int, begin long, tokens long, data binary")


def write_in_training_order(docs: DataFrame, tokenizer: str, path: str, key: int, sequence: int = SEQUENCE, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write the shards to ``path`` and return one row per sequence: place, shard, byte, source_sequence, crc32.

    A null text counts as empty and gives its end id alone.  The last sequence of the
    stream is filled up with zeros.  An id beyond 16 bits ends the job with an error.  A task that is
    run again writes the same bytes, and a shard takes its name only when it is complete.
    """
    stream = stored(token_stream(docs, tokenizer), "token_stream")
    begins, total = {}, 0
    for part, tokens in sorted(stream.groupBy("part").agg(F.sum("tokens")).collect()):  # one row for each input split
        begins[part] = total
        total += tokens
    count, stride = -(-total // sequence), 2 * sequence
    spark = docs.sparkSession
    partitions = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // shard_sequences)))
    shards_each = -(-(-(-count // shard_sequences)) // partitions)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            at, sizes, data = [], [], []
            for part, begin, tokens, packed in zip(*(c.to_pylist() for c in batch.columns)):
                begin, raw, done = begin + begins[part], codec.decompress(packed, 2 * tokens, asbytes=True), 0
                while done < tokens:
                    size = min(tokens - done, sequence - (begin + done) % sequence)
                    at.append(begin + done)
                    sizes.append(size)
                    data.append(codec.compress(raw[2 * done : 2 * (done + size)], asbytes=True))
                    done += size
            at = np.array(at, np.int64)
            places = permuted(at // sequence, count, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array((places // shard_sequences // shards_each).astype(np.int32)), pa.array(places), pa.array(at), pa.array(sizes, pa.int32()), pa.array(data, pa.binary())],
                ["range", "place", "at", "tokens", "data"],
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, (files, root) = pa.Codec("zstd"), FileSystem.from_uri(path)
        shard, out, rows, parts, own = None, None, [], [], uuid.uuid4().hex

        def end_sequence() -> None:
            if parts:
                data = b"".join(p for _, p in parts).ljust(stride, b"\0")
                out.write(data)
                rows.append((place, shard, place % shard_sequences * stride, parts[0][0] // sequence, zlib.crc32(data)))
                parts.clear()

        def end_shard() -> None:
            if out is not None:
                out.close()
                files.move(f"{root}/{own}.part", f"{root}/shard-{shard:08d}.bin")

        place = None
        for batch in batches:
            for _, next_place, at, tokens, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if next_place != place:
                    end_sequence()
                    place = next_place
                    if place // shard_sequences != shard:
                        end_shard()
                        shard = place // shard_sequences
                        out = files.open_output_stream(f"{root}/{own}.part")
                parts.append((at, codec.decompress(packed, 2 * tokens, asbytes=True)))
            if len(rows) > 10_000:
                yield _manifest(rows)
                rows.clear()
        end_sequence()
        end_shard()
        yield _manifest(rows)

    dealt = stream.mapInArrow(pieces, "range int, place long, at long, tokens int, data binary").repartitionById(partitions, F.col("range"))
    FileSystem.from_uri(path)[0].create_dir(FileSystem.from_uri(path)[1])
    written = dealt.sortWithinPartitions("place", "at").mapInArrow(write, "place long, shard long, byte long, source_sequence long, crc32 long")
    return stored(written, "shard_manifest")


def _manifest(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "shard", "byte", "source_sequence", "crc32"])


def document_training_order(spark: SparkSession, data_dir: str, key: int = 2024) -> DataFrame:
    """Write all documents as shards in the shared folder and list their sequences."""
    docs = read_table(spark, data_dir, "documents")
    return write_in_training_order(docs, tokenizer_path(), new_output_dir(spark, "training_order"), key)
