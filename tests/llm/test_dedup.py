"""Exact, near-duplicate and line de-duplication against plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from headway.llm import exact_dedup, golay, line_dedup, near_dedup, tables
from headway.llm.tables import stored
from headway.session import new_output_dir


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_keep_the_largest_id(spark, odd_rows, odd_dir):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[text or ""].append(doc_id)
    want = {(i, max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.document_duplicates(spark, odd_dir).collect()} == want


def test_exact_duplicates_with_repeated_rows_and_null_ids(spark, awkward_docs, no_docs):
    folder = lambda docs: docs.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    groups = defaultdict(list)
    for r in awkward_docs.collect():
        groups[r.text or ""].append(-1 if r.doc_id is None else r.doc_id)
    rows = exact_dedup.document_duplicates(spark, folder(awkward_docs)).collect()
    assert len(rows) == awkward_docs.count()
    assert Counter(r.text_sha256 for r in rows if r.kept) == {sha(t): 1 for t in groups}
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in rows} == {(sha(t), None if max(g) < 0 else max(g), len(g)) for t, g in groups.items()}
    assert exact_dedup.document_duplicates(spark, os.path.dirname(no_docs.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0])).count() == 0


def test_index_persists_between_deliveries(spark):
    path = new_output_dir(spark, "index")
    rows = lambda *r: spark.createDataFrame(r, "doc_id long, text string").select("doc_id", exact_dedup.text_digest("text").alias("digest"))
    exact_dedup.DigestIndex(spark, path, 4).add(rows((1, "a"), (2, "a"), (3, "b")))
    later = exact_dedup.DigestIndex(spark, path, 4)
    later.add(rows((4, "a"), (5, "c"), (6, None)))
    later.add(rows((7, "")))
    assert sorted(r.keep_id for r in later.entries().collect()) == [2, 3, 5, 6]


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints: dict) -> dict:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_all_pairs(spark, odd_rows, odd_dir):
    prints = {r[0]: plain_fingerprint((r[1] or "")) for r in odd_rows}
    group = plain_components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_dedup.document_near_duplicates(spark, odd_dir).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_links_and_components_of_fingerprint_chains(spark):
    rng = np.random.default_rng(5)
    prints = list(map(int, rng.integers(-(1 << 63), 1 << 63, 40)))
    for start in prints[:6]:  # chains whose neighbours differ in one or two bits, and stars around one fingerprint
        for step in range(12):
            flip = np.bitwise_or.reduce(np.left_shift(np.int64(1), rng.choice(64, 1 + step % 2, replace=False)))
            prints.append(int(np.int64(prints[-1] if step else start) ^ flip))
            prints.append(int(np.int64(start) ^ flip))
    prints = sorted(set(prints))
    want = plain_components({p: p & ((1 << 64) - 1) for p in prints})
    found = {r.node: r.component for r in near_dedup.components(near_dedup.links(spark.createDataFrame([(p,) for p in prints], "print long"))).collect()}
    assert {p: found.get(p, p) for p in prints} == want


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 500)
    keys = lambda w: [set(k[:n]) for k, n in zip(*map(np.ndarray.tolist, golay.near_codewords(w)))]
    for a in range(23):
        for b in range(a, 23, 5):
            other = words ^ (1 << a) ^ (0 if a == b else 1 << b)
            assert all(x & y for x, y in zip(keys(words), keys(other)))


def test_one_document_of_each_group_stays(spark, awkward_docs, no_docs):
    kept = near_dedup.keep_one_of_each_group(awkward_docs)
    assert kept.columns == awkward_docs.columns
    rows = kept.collect()
    prints = [plain_fingerprint(r.text or "") for r in rows]
    assert all((a ^ b).bit_count() > 2 for i, a in enumerate(prints) for b in prints[:i])
    assert {r.doc_id for r in rows} <= set(range(200)) and len(rows) > 20
    assert near_dedup.keep_one_of_each_group(no_docs).count() == 0


def plain_lines(texts: list[str], least: int) -> list[tuple[int, int, str]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    split = [t.split("\n") for t in texts]
    seen = Counter(k for lines in split for k in {key(x) for x in lines})
    stay = [[x for x in lines if not key(x) or seen[key(x)] < least] for lines in split]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(split, stay)]


def test_common_lines_go(spark, odd_rows, odd_dir):
    want = plain_lines([r[1] or "" for r in odd_rows], 10)
    assert any(n for _, n, _ in want)
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.document_line_dedup(spark, odd_dir).collect()}
    assert got == {r[0]: (n, dropped, sha(text)) for r, (n, dropped, text) in zip(odd_rows, want)}


def test_common_lines_with_repeated_rows_and_other_batches(spark, awkward_docs, no_docs):
    texts = sorted(x[2] for x in plain_lines([r.text or "" for r in awkward_docs.collect()], 4))
    for batches in (1, 5):
        assert sorted(r.text for r in line_dedup.drop_common_lines(awkward_docs, 4, batches).collect()) == texts
    assert line_dedup.keep_own_lines(no_docs).count() == 0
    assert line_dedup.keep_own_lines(awkward_docs).columns == awkward_docs.columns


def test_copies_of_a_text_keep_its_lines(spark):
    """A made-up text with 20 copies is one text; a line of 12 different texts is common."""
    copied = "\n".join(f"line {k} of a text that was copied often" for k in range(8))
    rows = [(i, copied) for i in range(20)] + [(100 + i, f"text {i} has {sha(str(i))} to say\nShared by many") for i in range(12)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "documents")
    cleaned = stored(line_dedup.keep_own_lines(docs), "cleaned")
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: t.removesuffix("\nShared by many") for i, t in rows}
    assert [r.text for r in near_dedup.keep_one_of_each_group(cleaned).collect()].count(copied) == 1


@pytest.fixture
def other_splits(spark, monkeypatch):
    """After the first stored step, files are split differently."""

    def stored_and_resplit(df, name, *compression):
        out = stored(df, name, *compression)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        return out

    for module in (tables, line_dedup, near_dedup):
        monkeypatch.setattr(module, "stored", stored_and_resplit)
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    yield
    for key in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{key}")


def test_common_lines_go_from_their_documents_however_files_are_split(spark, odd_rows, odd_docs, other_splits):
    want = plain_lines([r[1] or "" for r in odd_rows], 10)
    got = {r.doc_id: r.text for r in line_dedup.drop_common_lines(odd_docs).collect()}
    assert got == {r[0]: text for r, (_, _, text) in zip(odd_rows, want)}


def test_first_of_each_group_stays_however_files_are_split(spark, odd_rows, odd_docs, other_splits):
    group = plain_components({r[0]: plain_fingerprint(r[1] or "") for r in odd_rows})
    assert sorted(r.doc_id for r in near_dedup.keep_one_of_each_group(odd_docs).collect()) == sorted(set(group.values()))


def test_runs_are_merged_by_level(spark):
    runs = line_dedup.LineRuns(min_documents=3, runs_to_merge=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(1, 1), (2, batch)], "high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.common().collect()] == [(1, 1)]


def test_time_grows_with_the_lines_of_a_text(spark):
    """A long text of common lines takes no longer a line than a short one does."""
    rows = [(i, "\n".join(f"line {k}" for k in range(100_000)) + f"\nown {i}") for i in range(10)]
    left = line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in left) == [(i, f"own {i}", 100_001, 100_000) for i in range(10)]
