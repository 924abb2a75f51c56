"""Group spelling variants: words one edit apart, the rare one under the frequent one.

Two words one edit apart have their first or their last half in common.  Words are
therefore dealt by both halves, and every group is a sorted list of words (read
backwards for the last half).

A group is compared with itself by walking its list: all words that start alike share
one row of the edit matrix, of which the three cells next to the diagonal are kept.
Common starts come from the lengths that neighbours share (LCP).  A range whose
start is more than one edit away from a word is skipped whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table, stored

MIN_LENGTH, MIN_COUNT = 7, 2
FORM_RATIO = 10
"""A word is a variant of a near word that is so many times as frequent."""
TYPO_EVERY = 31
"""One occurrence in so many has a letter dropped before words are counted."""
MOST_WORDS = 20_000
"""Words of a group that one task compares others with; larger groups are dealt into several."""
_DEAD = 9


def dropped_letter(doc_id: int | None, run: str) -> str:
    """The run, without one letter where the hash of document and run says so.  A null id counts as an empty one."""
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    if h % TYPO_EVERY:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of at least ``min_length`` Latin letters, A-Z in lower case.  Null counts as empty."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if text.is_valid:
                    for run, n in Counter(runs.findall(text.as_buffer().to_pybytes().lower().decode())).items():
                        found[dropped_letter(doc_id, run)] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    words = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def with_halves(words: DataFrame) -> DataFrame:
    """(half, own, n, size): each word under its first and last half; ``own`` is the word as its list reads it.

    Words of length L and L + 1 that differ by one edit share (L - 1) / 2 letters at one
    end at least, so a word also goes under the half that shorter ones have.
    """
    length = F.length("word")
    sides = F.array(F.struct(F.lit(">").alias("side"), F.col("word").alias("own")), F.struct(F.lit("<").alias("side"), F.reverse("word").alias("own")))
    sizes = F.array_distinct(F.array(F.floor((length - 1) / 2), F.floor((length - 2) / 2)).cast("array<int>"))
    rows = words.select("n", sizes.alias("sizes"), F.explode(sides).alias("s")).select("n", "s.*", F.explode("sizes").alias("size"))
    return rows.select(F.concat("side", F.substring("own", F.lit(1), F.col("size"))).alias("half"), "own", "n", "size")


def near_pairs(own: list[bytes], asks: np.ndarray, first: np.ndarray, last: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): word i of ``asks`` and word j of own[first:last], exactly one edit apart.

    ``own`` holds sorted lists of Latin-1 words one after the other; ``first``, ``last``
    and ``known`` give, for each asking word, its list and how many letters all of it share.
    """
    size = np.array([len(w) for w in own])
    begin = np.cumsum(size + 1) - size - 1
    flat = np.frombuffer(b"\0".join([*own, bytes(4)]), np.uint8)
    letter = lambda word, at: np.where(at < size[word], flat[np.minimum(begin[word] + at, len(flat) - 1)], 0)
    shared = np.zeros(len(own), np.int64)  # letters that each word shares with the one before
    todo, depth = np.arange(1, len(own)), 0
    while len(todo):
        todo = todo[(size[todo] > depth) & (size[todo - 1] > depth) & (letter(todo, depth) == letter(todo - 1, depth))]
        depth += 1
        shared[todo] = depth
    found, waiting = [], (asks, first, last, known)
    ask, low, high = asks[:0], first[:0], last[:0]
    left = middle = right = np.empty(0, np.int64)  # edits to the asking word's start, one letter shorter, as long, one longer
    depth = int(known.min(initial=0))
    while len(ask) or len(waiting[0]):
        new = waiting[3] == depth
        ask, low, high = (np.concatenate([x, w[new]]) for x, w in zip((ask, low, high), waiting))
        fresh = np.ones(new.sum(), np.int64)
        left, middle, right = np.concatenate([left, fresh]), np.concatenate([middle, 0 * fresh]), np.concatenate([right, fresh])
        waiting = tuple(w[~new] for w in waiting)
        ended = size[low] == depth  # the first word of a range may end here
        rest = size[ask] - depth
        edits = np.select([rest == -1, rest == 0, rest == 1], [left, middle, right], _DEAD)
        hit = ended & (edits == 1)
        found.append((ask[hit], low[hit]))
        low = low + ended
        stay = low < high
        ask, low, high, left, middle, right = (x[stay] for x in (ask, low, high, left, middle, right))
        # split each range where the next letter changes
        breaks = np.flatnonzero(shared <= depth)
        after, until = np.searchsorted(breaks, low, "right"), np.searchsorted(breaks, high)
        parts = until - after + 1
        of = np.repeat(np.arange(len(ask)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        edge = np.append(breaks, 0)
        start = np.where(nth == 0, low[of], edge[np.minimum(after[of] + nth - 1, len(breaks))])
        end = np.where(nth == parts[of] - 1, high[of], edge[np.minimum(after[of] + nth, len(breaks))])
        ask, low, high, left, middle, right = ask[of], start, end, left[of], middle[of], right[of]
        # next row of the matrix
        new_letter = letter(low, depth)
        change = lambda back: (new_letter != letter(ask, np.maximum(depth + back, 0))).astype(np.int64)
        shorter = np.minimum(middle + 1, left + change(-1))
        level = np.minimum(np.minimum(right + 1, shorter + 1), middle + change(0))
        longer = np.minimum(level + 1, right + change(1))
        depth += 1
        level, longer = np.where(depth > size[ask], _DEAD, level), np.where(depth + 1 > size[ask], _DEAD, longer)
        alive = np.minimum(np.minimum(shorter, level), longer) <= 1
        ask, low, high, left, middle, right = (x[alive] for x in (ask, low, high, shorter, level, longer))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (asks[:0], asks[:0])


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about so many rows that end where a group (the first two columns) ends."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if len(held) >= rows:
            held = held.combine_chunks()
            last = held.slice(len(held) - 1).select([0, 1]).to_pylist()[0]
            same = np.asarray(pc.equal(held[0], last["half"])) & np.asarray(pc.equal(held[1], last["part"]))
            cut = len(held) - int(same.sum())
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut).combine_chunks()
    if held is not None and len(held):
        yield held.combine_chunks()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted (half, part, own, n, size, asks, listed) rows: number of near words of each, and the best one, by the half they share."""
    for table in _whole_groups(batches):
        half, part, own = (table[c].to_pylist() for c in ("half", "part", "own"))
        n, size, asks, listed = (table[c].to_numpy() for c in ("n", "size", "asks", "listed"))
        backwards = np.array([h[0] == "<" for h in half], bool)
        words = [w[::-1] if b else w for w, b in zip(own, backwards)]
        groups = np.array([0, *(i for i in range(1, len(half)) if half[i] != half[i - 1] or part[i] != part[i - 1]), len(half)])
        which = np.repeat(np.arange(len(groups) - 1), np.diff(groups))[asks]
        i, j = near_pairs([w.encode("latin-1") for w in own], np.flatnonzero(asks), groups[which], groups[which + 1], size[asks].astype(np.int64))
        length = np.array([len(w) for w in own])
        keep = listed[j] & ((np.minimum(length[i], length[j]) - 1) // 2 == size[i])
        i, j = i[keep], j[keep]
        # a pair that shares its first half, too, is found there
        keep = np.array([not backwards[a] or words[a][: size[a]] != words[b][: size[a]] for a, b in zip(i.tolist(), j.tolist())], bool)
        i, j = i[keep], j[keep]
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((place[j], -n[j], i))
        i, best, count = np.unique(i[order], return_index=True, return_counts=True)
        form = j[order][best]
        yield pa.RecordBatch.from_arrays([pa.array([words[k] for k in i], pa.string()), pa.array(count), pa.array(n[form]), pa.array([words[k] for k in form], pa.string())], ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, n_near, form, form_n): for words with near ones, their number and the most
    frequent of them, the smallest at ties.  ``words`` is a stored (word, n) table.

    A group larger than ``most_words`` is dealt into parts, and the words of every part ask
    in each part's list: no task holds more than two parts at once.
    """
    halves = with_halves(words)
    large = halves.groupBy("half").agg(F.count("*").alias("members")).filter(F.col("members") > most_words)
    large = stored(large.select("half", F.ceil(F.col("members") / most_words).alias("parts")), "large_groups")
    dealt = halves.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("home", F.pmod(F.xxhash64("own"), F.col("parts")))
    cells = F.expr("flatten(transform(sequence(0L, parts - 1), k -> array(home * parts + k, k * parts + home)))")
    dealt = dealt.withColumn("part", F.explode(F.array_distinct(cells)))
    listed, asks = F.floor(F.col("part") / F.col("parts")) == F.col("home"), F.col("part") % F.col("parts") == F.col("home")
    dealt = dealt.select("half", "part", "own", "n", "size", asks.alias("asks"), listed.alias("listed"))
    found = dealt.repartition("half", "part").sortWithinPartitions("half", "part", "own").mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form) links without cycles: the last word that forms lead to.  Every pass doubles the way that was followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        seen = Observation()
        further = roots.select(F.col("word").alias("of"), F.col("root").alias("further"))
        moved = roots.join(further, F.col("root") == F.col("of"), "left").observe(seen, F.count("further").alias("moved"))
        roots = stored(moved.select("word", F.coalesce("further", "root").alias("root")), "roots")
        if not seen.get["moved"]:
            return roots


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word of a stored (word, n) table.

    ``form`` is the word's most frequent near word if that is at least ``ratio`` times as
    frequent, ``root`` the end of its chain of forms.  An empty table gives an empty one.
    """
    near = near_words(words)
    found = words.join(near, "word", "left").withColumn("enough", F.col("form_n") >= ratio * F.col("n"))
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("enough"), F.col("form")).alias("form"), F.when(F.col("enough"), F.col("form_n")).alias("form_n")
    ), "forms")
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    words = stored(count_words(read_table(spark, data_dir, "documents")), "words")
    return spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
