"""Similar documents against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest

from headway.llm import jaccard_join


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(zip(*(words[k:] for k in range(4)))) if len(words) > 3 else {tuple(words)} - {()}


def expected(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(r[1]) for r in rows]
    near = [[j for j in range(len(rows)) if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] for i in range(len(rows))]
    out = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo = [k for j in todo for k in near[j] if k not in seen and not seen.add(k)]
        ids = [rows[k][0] for k in seen if rows[k][0] is not None]
        out.append((row[0], len(sets[i]), min(ids, default=None), len(near[i])))
    return sorted(out, key=str)


def chains(rng: random.Random) -> list[tuple]:
    """Made-up texts that are edited again and again, so that ends of a chain are no longer alike."""
    rows = []
    for k in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 6, 30, 80, 300]))]
        for _ in range(25):
            rows.append((len(rows), " ".join(words), None, None, None))
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return rows


@pytest.mark.parametrize("block_shingles", [1 << 19, 400])
def test_links_equal_all_pairs(spark, odd_rows, tmp_path, block_shingles, monkeypatch):
    monkeypatch.setattr(jaccard_join.alike_sets, "__defaults__", (block_shingles,))
    monkeypatch.setattr(jaccard_join, "CELL_ROWS", 50)
    rows = odd_rows + [(1000 + r[0], *r[1:]) for r in chains(random.Random(2))]
    rows += rows[:5] + [(None, *r[1:]) for r in rows[:6]] + [(3000, "One two", None, None, 1), (2999, "one  TWO", None, None, 1)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, cell int").repartition(3).write.parquet(path)
    got = jaccard_join.similar_documents(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_no_documents(spark, no_docs):
    assert jaccard_join.similar_documents(no_docs).count() == 0
