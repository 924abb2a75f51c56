"""All stages of the corpus pipeline over small odd tables, and over empty ones."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import corpus_pipeline
from headway.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")
LABELS = "doc_id long, quality int"


def test_all_stages_on_odd_rows(spark, awkward_docs, no_docs, tmp_path):
    """Repeated rows, null ids and clashing columns reach the packed sequences without a crash."""
    labels = [(i, 1) for i in range(40)] + [(None, 1), (3, None)]
    awkward_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    sequences = defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert len(p.ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sorted(sequences) == list(range(len(sequences))) and sequences
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= packing.SEQUENCE

    no_docs.write.parquet(str(tmp_path / "nothing" / "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "nothing" / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "nothing")).count() == 0
