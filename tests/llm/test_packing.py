"""Packing and training order: exact round trips of all token ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from headway.llm import cutting_stock, packing, tokens, training_order
from headway.session import new_output_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def plain_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_word_ids_equal_the_tokenizer(odd_rows):
    """The odd texts hold contractions, special tokens, digits, signs, accents and other scripts."""
    texts = ["Don't I'LL x's a<|endoftext|>b", "", None, "  \n", "It is 12ab\x1f3   z\tq", "ÜNÏ© µ ÿ ß İ É é", "日本 語***", "A,B;c!!! -- 'quoted' 3.14"]
    texts += [r[1] for r in odd_rows[:30]]
    encoder = tokens.WordIds(PATH)
    for _ in range(2):  # the second time from memory
        assert [[*ids, packing.END_ID] for ids in map(np.ndarray.tolist, encoder.encode(texts))] == [plain_ids(t) for t in texts]


def test_other_tokenizers_give_their_own_ids(odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json")
    texts = ["Hello world, Hello", "", None, " \n\tTwo  spaces", "Ünï 語 <|endoftext|>", *(r[1] for r in odd_rows[:10])]
    plain = Tokenizer.from_file(path)
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in tokens.encoder_for(path).encode(texts)] == want and want[0] == [15496, 995, 11, 18435]
    assert isinstance(tokens.encoder_for(PATH), tokens.WordIds)


def test_ids_beyond_16_bits_are_refused():
    assert training_order.as_16_bits(np.array([0, 65535], np.uint32)).tolist() == [0, 65535]
    with pytest.raises(ValueError, match="65536"):
        training_order.as_16_bits(np.array([1, 65536], np.uint32))


def check_pieces(pieces: list, documents: dict) -> None:
    """Every id lies in one piece, and pieces lie side by side in sequences numbered from 0."""
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(of_doc) == set(documents)
    for doc_id, own in of_doc.items():
        ids, at = documents[doc_id], 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    assert sorted(of_sequence) == list(range(len(of_sequence)))
    for own in of_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE


def test_all_tokens_are_packed_once(odd_docs, odd_rows):
    pieces = packing.pack_documents(odd_docs, PATH).collect()
    documents = {r[0]: plain_ids(r[1]) for r in odd_rows}
    check_pieces(pieces, documents)
    assert all(p.ids == documents[p.doc_id][p.start : p.start + p.length] for p in pieces)
    sequences = 1 + max(p.sequence_id for p in pieces)
    assert sum(map(len, documents.values())) > 0.9 * packing.SEQUENCE * sequences


def test_packing_repeated_rows_null_ids_and_nothing(awkward_docs, no_docs):
    pieces = packing.pack_documents(awkward_docs, PATH, with_ids=False).collect()
    assert sum(p.length for p in pieces) == sum(len(plain_ids(r.text)) for r in awkward_docs.collect())
    assert packing.pack_documents(no_docs, PATH).count() == 0


@pytest.mark.parametrize("least, most", [(1, 1), (17, 17), (1, 59), (60, 130), (200, 900), (1, 2048)])
def test_little_padding_whatever_the_lengths(spark, least, most):
    lengths = np.random.default_rng(least).integers(least, most + 1, 40_000).tolist()
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
    rows = packing.pack(pieces).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in rows) <= packing.SEQUENCE and sum(r[1] for r in rows) == sum(lengths)
    fits = max(sum(lengths) / packing.SEQUENCE, sum(n > packing.SEQUENCE // 2 for n in lengths), len(lengths) / (packing.SEQUENCE // least))
    assert len(rows) <= 1.02 * fits + 1


def test_plan_holds_every_item_once():
    rng = np.random.default_rng(0)
    for capacity, items in ((8, 50), (32, 3), (64, 5000)):
        demand = np.bincount(rng.integers(1, capacity + 1, items), minlength=capacity + 1)[1:]
        plan = cutting_stock.plan_patterns(demand, capacity)
        sizes = np.arange(1, capacity + 1)
        assert (sum(row * times for row, times in plan) == demand).all()
        assert all((row * sizes).sum() <= capacity for row, _ in plan)
        least = -(-(demand * sizes).sum() // capacity)
        assert sum(times for _, times in plan) <= 1.1 * max(least, (demand[capacity // 2 :]).sum()) + 3


def test_permutation_is_one_to_one():
    for count in (1, 2, 3, 17, 1000, 4097):
        places = training_order.permuted(np.arange(count), count, key=5)
        assert sorted(places) == list(range(count))
    assert (places != training_order.permuted(np.arange(count), count, key=6)).any()
    assert np.corrcoef(places, np.arange(count))[0, 1] < 0.1


def test_shards_hold_the_whole_stream(spark, odd_docs, no_docs):
    path = new_output_dir(spark, "shards")
    rows = training_order.write_in_training_order(odd_docs, PATH, path, key=1, sequence=64, shard_sequences=32).collect()
    folder, stride = path.removeprefix("file://"), 128
    stream = {}
    for r in rows:
        with open(os.path.join(folder, f"shard-{r.shard:08d}.bin"), "rb") as f:
            f.seek(r.byte)
            stream[r.source_sequence] = data = f.read(stride)
        assert zlib.crc32(data) == r.crc32 and r.byte == r.place % 32 * stride
    assert sorted(r.place for r in rows) == sorted(stream) == list(range(len(rows)))
    ids = np.frombuffer(b"".join(stream[k] for k in sorted(stream)), "<u2").tolist()
    documents, own = defaultdict(int), []
    for r in odd_docs.collect():
        documents[tuple(plain_ids(r.text))] += 1
    total = sum(len(d) * n for d, n in documents.items())
    assert not any(ids[total:])
    for i in ids[:total]:  # the end id closes each document
        own.append(i)
        if i == packing.END_ID and documents.get(tuple(own)):
            documents[tuple(own)] -= 1
            own = []
    assert not own and not any(documents.values())
    assert training_order.write_in_training_order(no_docs, PATH, new_output_dir(spark, "shards"), key=1).count() == 0
