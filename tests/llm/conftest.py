"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu".split()


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, shared lines, empty and null texts, null fields, one long text."""
    rng = random.Random(3)
    rows, shared = [], "All rights reserved by the makers of this text"
    base = words(rng, 400)
    for i in range(120):
        text = "\n".join(words(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 5)))
        if i % 6 == 0:
            text += "\n  " + (shared.upper() if i % 12 else shared) + "\t"
        if i % 10 == 1:
            text = base
        if i % 10 == 2:
            text = base + " " + words(rng, 1 + i % 3)
        rows.append((i, text, None if i % 7 == 0 else "xx", None if i % 11 == 0 else f"s{i % 4}", len(text)))
    rows += [(200, None, None, None, None), (201, "", "xx", "s1", 0), (202, " \n\t\n", "yy", "s1", 4), (203, words(rng, 20_000), "xx", "s2", None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    """The rows as a stored table of several files."""
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(odd_rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def odd_dir(odd_docs) -> str:
    return odd_docs.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]


@pytest.fixture(scope="session")
def awkward_docs(spark, odd_rows, tmp_path_factory):
    """Repeated rows, null ids and extra columns with names that the jobs use themselves."""
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = odd_rows[:40] + odd_rows[:5] + [(None, *r[1:]) for r in odd_rows[:6]]
    extra = "size long, target double, row_id long, score double, part int, documents long, key string"
    spark.createDataFrame([(*r, 1, None, 2, 0.5, 3, 4, "k") for r in rows], f"{DOCS}, {extra}").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([], DOCS).write.parquet(path)
    return spark.read.parquet(path)
