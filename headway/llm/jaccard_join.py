"""Link documents whose sets of word shingles are alike, by Jaccard similarity.

Shingles have one order everywhere: rare ones first.  Two sets that are alike share at
least m of the first ones, if each shows m more than the fewest that it has to show.
How many more a document shows, it decides by the cost of the candidates that its
shingles will bring; the more two documents show, the more they must share before they
are compared (``ell`` below).

1. Count in how many documents each shingle is.  Documents lie in cells of bounded size;
   a cell sends each of its shingles once, so frequent ones don't pile up, and gets back
   only those that are elsewhere, too.
2. Most documents have too few of these to be like any other and leave.  The others show
   their first shingles; those that show a common one form a family.
3. Inside a family, documents that share enough of what they show are compared.
   Families beyond a bounded size are dealt into blocks, which meet in pairs where they
   show a common shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.near_dedup import components
from headway.llm.spans import find_words, mixed, text_groups
from headway.llm.tables import read_table, stored

SHINGLE_WORDS = 4
SIMILAR = 85
"""Per cent of the union that two sets must share."""
MOST_MORE = 8
"""Shingles that a document may show beyond the first."""
CELL_ROWS = 4096
BUCKET_DOCUMENTS = 16_384
"""Documents whose shingles one counting task gets, about."""
BLOCK_SHINGLES = 1 << 19
"""Shingles of a family that one comparing task gets from either side, about."""

_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def shingle_sets(texts: list) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each UTF-8 text.  A text with fewer words is one shingle, one without words has none."""
    words = find_words([bytes(t).lower() for t in texts])
    hashes, n = words.hashes(), len(words.starts)
    count = np.bincount(words.text, minlength=len(texts))
    first = np.cumsum(count) - count
    shingles = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        same = np.flatnonzero(words.text[k:] == words.text[: n - k]) if k < n else np.empty(0, np.intp)
        shingles[same] += mixed(hashes[same + k] ^ _STEPS[k])
    shingles = mixed(shingles)
    sets = []
    for begin, size in zip(first.tolist(), np.maximum(count - SHINGLE_WORDS + 1, np.minimum(count, 1)).tolist()):
        own = shingles[begin : begin + size]
        own.sort()
        sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
    return sets


def packed(numbers: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as compressed differences, bytes of equal rank together."""
    return pa.compress(np.diff(numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    raw = pa.decompress(data, 8 * size, "zstd", asbytes=True) if size else b""
    return np.cumsum(np.frombuffer(raw, np.uint8).reshape(8, size).T.copy().view("<u8").ravel(), dtype=np.uint64)


def in_cells(docs: DataFrame) -> DataFrame:
    """(cell, doc_id, text) for documents read straight from files: a cell is a stretch of
    rows of one file, whatever the input splits."""
    cell = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / CELL_ROWS))
    return docs.select(cell.alias("cell"), "doc_id", "text")


def shared_shingles(cells: DataFrame, buckets: int) -> DataFrame:
    """(cell, size, shingles, counts): shingles of each cell that two or more documents have, and how many have them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_of, rows = batch.column(0).to_numpy(), []
            for cell in np.unique(cell_of):
                own = batch.column(1).filter(pa.array(cell_of == cell))
                sets = [s for group in text_groups(own) for s in shingle_sets(group)]
                shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
                bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                for b in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[b], cuts[b + 1])
                    rows.append((b, cell, cuts[b + 1] - cuts[b], packed(shingles[part]), pa.compress(counts[part].astype("<i4").tobytes(), "zstd", asbytes=True)))
            yield _columns(rows, (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()), ["bucket", "cell", "size", "shingles", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        for bucket in sorted({r[0] for r in held}):
            own = [r for r in held if r[0] == bucket]
            sizes = [r[2] for r in own]
            shingles = np.concatenate([unpacked(r[3], r[2]) for r in own])
            counts = np.concatenate([np.frombuffer(pa.decompress(r[4], 4 * r[2], "zstd", asbytes=True), "<i4") for r in own])
            order = np.argsort(shingles, kind="stable")
            begins = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]))
            totals = np.empty(len(shingles), np.int64)
            totals[order] = np.repeat(np.add.reduceat(counts[order], begins, dtype=np.int64), np.diff(begins, append=len(order)))
            rows, at = [], 0
            for r, size in zip(own, sizes):
                shared = np.flatnonzero(totals[at : at + size] > 1) + at
                if len(shared):
                    rows.append((r[1], len(shared), packed(shingles[shared]), pa.compress(totals[shared].tobytes(), "zstd", asbytes=True)))
                at += size
            yield _columns(rows, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), ["cell", "size", "shingles", "counts"])

    sent = cells.select("cell", "text").mapInArrow(send, "bucket int, cell long, size long, shingles binary, counts binary")
    return sent.repartitionById(buckets, F.col("bucket")).mapInArrow(count, "cell long, size long, shingles binary, counts binary")


def _columns(rows: list[tuple], types: tuple, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)], names)


def needed(size: int) -> int:
    """Shingles that a set of this size shares with any that is alike, at least."""
    return -(-SIMILAR * size // 100)


def shown(size: int, counts: np.ndarray) -> tuple[int, int]:
    """(ell, number of shared shingles shown) of a set, from the frequencies of its shared
    shingles, rare ones first.

    With ``ell`` the set shows its first size - needed + ell shingles and brings as many
    candidate places as these are frequent.  At most one in ell of them is a document to
    compare with, which costs as much as the set is large.
    """
    alone, most = size - len(counts), min(MOST_MORE, needed(size))
    first = size - needed(size) + 1 - alone
    if first <= 0:
        return 1, 0
    places = np.cumsum(counts)[first - 1 : first - 1 + most].astype(np.float64)
    ell = 1 + int(np.argmin(places + places * size / np.arange(1, len(places) + 1)))
    return ell, first - 1 + ell


def candidate_sets(cells: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, ell, shows, shingles) of every document.

    ``shingles`` holds the shared ones, rare ones first, of which the set shows the first
    ``shows``; it is null where no other set can be alike.  Equal sets have equal digests.
    """

    def order(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        known = [unpacked(*x) for x in zip(shared["shingles"], shared["size"])]
        totals = [np.frombuffer(pa.decompress(c, 8 * n, "zstd", asbytes=True), np.int64) for c, n in zip(shared["counts"], shared["size"])]
        known, totals = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((known, np.uint64), (totals, np.int64)))
        by_value = np.argsort(known)
        known, totals = known[by_value], totals[by_value]
        rows = []
        for group in text_groups(pa.array(texts["text"], pa.string())):
            for own in shingle_sets(group):
                at = np.searchsorted(known, own)
                there = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == own) if len(known) else at[:0]
                counts = totals[at[there]]
                rare = np.lexsort((own[there], counts))
                ell, shows = shown(len(own), counts[rare]) if len(own) else (1, 0)
                digest = xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None
                rows.append((len(own), digest, ell, shows, own[there][rare].view(np.int64) if shows else None))
        found = pd.DataFrame(rows, columns=["n_shingles", "digest", "ell", "shows", "shingles"])
        return pd.concat([texts[["doc_id"]].reset_index(drop=True), found], axis=1)

    schema = "doc_id long, n_shingles long, digest binary, ell int, shows int, shingles array<long>"
    return cells.groupBy("cell").cogroup(shared.groupBy("cell")).applyInPandas(order, schema)


def overlaps(shingles: np.ndarray, owner: np.ndarray, sets: int, dense: int = 32, columns: int = 4096) -> np.ndarray:
    """(sets, sets): number of shingles that two sets share, from (shingle, owner) entries.

    Shingles with few owners add up pair by pair, the others by matrix products.
    """
    order = np.argsort(shingles, kind="stable")
    owner = owner[order]
    begins = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]))
    sizes = np.diff(begins, append=len(order))
    out = np.zeros((sets, sets), np.float32)
    for size in range(2, dense):
        members = owner[begins[sizes == size][:, None] + np.arange(size)]
        pairs = members[:, :, None] * sets + members[:, None, :]
        if len(members):
            out += np.bincount(pairs.ravel(), minlength=sets * sets).reshape(sets, sets)
    large = np.flatnonzero(sizes >= dense)
    for at in range(0, len(large), columns):
        part = large[at : at + columns]
        held = np.zeros((sets, len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), sizes[part])
        held[owner[np.concatenate([np.arange(b, b + s) for b, s in zip(begins[part], sizes[part])])], column] = 1
        out += held @ held.T
    return out


def alike_in_family(family: pd.DataFrame) -> pd.DataFrame:
    """(a, b, copies): links that connect all alike sets of a family (or of two of its
    blocks), and for each set a row with b = a and the copies of the sets that it is linked with."""
    size, ell, shows = (family[c].to_numpy() for c in ("n_shingles", "ell", "shows"))
    sets = [np.asarray(s, np.int64) for s in family["shingles"]]
    entries = lambda parts: (np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts]), len(parts))
    candidate = overlaps(*entries([s[:k] for s, k in zip(sets, shows)])) >= np.minimum(ell[:, None], ell)
    np.fill_diagonal(candidate, False)
    home, (left, right) = family["home"].to_numpy(), family[["left", "right"]].iloc[0]
    if left != right:  # pairs within a block are found where it meets itself
        candidate &= home[:, None] != home
    some = np.flatnonzero(candidate.any(axis=1))
    digest = family["digest"].to_numpy()
    if not len(some):
        return pd.DataFrame({"a": digest[:0], "b": digest[:0], "copies": np.empty(0, np.int64)})
    both = overlaps(*entries([sets[i] for i in some]))
    linked = candidate[np.ix_(some, some)] & (100 * both >= SIMILAR * (size[some][:, None] + size[some] - both))
    label = np.arange(len(some))
    while True:
        lowest = np.where(linked, label, len(some)).min(axis=1)
        spread = np.minimum(label, lowest)
        spread = spread[spread]
        if (spread == label).all():
            break
        label = spread
    copies = linked @ family["copies"].to_numpy()[some]
    own, with_links = digest[some], np.flatnonzero(copies)
    joined = np.flatnonzero(label != np.arange(len(some)))
    return pd.DataFrame({
        "a": np.concatenate([own[joined], own[with_links]]), "b": np.concatenate([own[label[joined]], own[with_links]]),
        "copies": np.concatenate([np.zeros(len(joined), np.int64), copies[with_links]]).astype(np.int64),
    })


def alike_sets(sets: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``alike_in_family`` over all families of distinct ``sets``."""
    shows = stored(sets.select("digest", F.explode(F.slice("shingles", F.lit(1), F.col("shows"))).alias("shingle")), "shown_shingles")
    first = shows.groupBy("shingle").agg(F.min("digest").alias("first"), F.count("*").alias("n")).filter("n > 1")
    links = shows.join(first, "shingle").filter("digest <> first").select(F.col("first").alias("a"), F.col("digest").alias("b")).distinct()
    families = components(links).select(F.col("node").alias("digest"), F.col("component").alias("family"))
    members = stored(sets.join(families, "digest"), "families")
    weight = members.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / block_shingles).alias("blocks"))
    large = stored(weight.filter("blocks > 1"), "large_families")
    # sets that show the same rarest shingle are likely alike: they share a block
    home = F.pmod(F.xxhash64(F.element_at("shingles", 1)), F.coalesce("blocks", F.lit(1)))
    members = stored(members.join(large, "family", "left").withColumn("home", home), "blocks")
    split = members.filter("blocks > 1").select("family", "home", F.explode(F.slice("shingles", F.lit(1), F.col("shows"))).alias("shingle")).distinct()
    other = split.select("family", "shingle", F.col("home").alias("right"))
    meets = split.join(other, ["family", "shingle"]).select("family", F.col("home").alias("left"), "right").filter("left <= right").distinct()
    meets = stored(meets, "block_pairs")
    ends = meets.select("family", F.explode(F.array_distinct(F.array("left", "right"))).alias("home"), "left", "right")
    parts = members.filter("blocks > 1").join(ends, ["family", "home"])
    whole = members.filter("blocks is null").withColumns({"left": F.lit(0).cast("long"), "right": F.lit(0).cast("long")})
    cells = whole.unionByName(parts).groupBy("family", "left", "right")
    return stored(cells.applyInPandas(alike_in_family, "a binary, b binary, copies long"), "alike_sets")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every document of a table read from files.

    ``component_id`` is the smallest doc_id that links lead to, ``n_links`` the number of
    other documents that are alike.  Documents without words have no links, not even
    with each other; null texts count as empty.  A null id counts as larger than any other.
    """
    spark = docs.sparkSession
    cells, rows = in_cells(docs), docs.count()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // BUCKET_DOCUMENTS))
    found = stored(candidate_sets(cells, shared_shingles(cells, buckets)), "shingle_sets")
    copies = found.filter("digest is not null").groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    copies = stored(copies, "distinct_sets")
    sets = found.filter("shows > 0").dropDuplicates(["digest"]).drop("doc_id").join(copies.drop("first_id"), "digest")
    alike = alike_sets(stored(sets, "candidate_sets"))
    labels = components(alike.filter("a <> b").select("a", "b")).select(F.col("node").alias("digest"), "component")
    links = alike.filter("a = b").groupBy(F.col("a").alias("digest")).agg(F.sum("copies").alias("linked"))
    known = copies.join(labels, "digest", "left").join(links, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    known = stored(known, "labelled_sets")
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = stored(known.join(smallest, "component").select("digest", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "set_links")
    every = found.select("doc_id", "n_shingles", "digest").join(known, "digest", "left")
    own = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return every.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
