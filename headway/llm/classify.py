"""Language and quality of whole texts, by byte-convolutional networks.

A network learns on the driver from windows of a bounded sample of labelled
documents.  Scoring needs no shuffle: every task cuts its texts into windows
that cover them whole and averages the windows' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.byte_cnn import ByteConvNet, windows
from headway.llm.tables import free_name, read_table

WINDOW, STEP = 256, 240
"""Bytes in a window, and from one window's start to the next."""
SAMPLE_DOCS = 4000
"""Labelled documents to learn from, about; fewer if the table has fewer."""
KEEP_SCORE = 0.3


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def label_shares(labelled: DataFrame, label: str, docs: int = SAMPLE_DOCS) -> dict:
    """Which share of each label's documents to learn from, for about ``docs`` in all: each label
    gets its share of them, but at least a tenth of an equal share where it has so many."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}  # one row for each class
    total = sum(counts.values())
    return {k: max(docs * n / total, 0.1 * docs / len(counts)) / n for k, n in counts.items()}


def drawn(doc_id: Column, share: Column | float) -> Column:
    """Whether a hash of doc_id puts a document into a sample of this share of all."""
    return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(1 << 20)) < share * (1 << 20)


def sample_labelled(labelled: DataFrame, label: str, shares: dict) -> DataFrame:
    """The rows that ``shares`` of each label draw."""
    share = F.lit(0.0)
    for k, part in shares.items():
        share = F.when(F.col(label) == F.lit(k), part).otherwise(share)
    return labelled.filter(drawn(F.col("doc_id"), share))


def learn(sample: DataFrame, label: str) -> tuple[ByteConvNet | None, list]:
    """A network trained on the windows of the sample's whole texts, and its classes in
    order; none without at least two classes.  Each text counts alike, however long it is."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [windows((text or "").encode("utf-8", "replace"), WINDOW, STEP).tobytes() for text in b["text"]]
            yield pd.DataFrame({"windows": found, "value": b[label]})

    kind = sample.schema[label].dataType.simpleString()
    got = sample.select("text", label).mapInPandas(cut, f"windows binary, value {kind}").toPandas()
    classes = sorted(got["value"].unique().tolist())
    if len(classes) < 2:
        return None, classes
    got = got.sort_values(["windows", "value"])
    texts = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in got["windows"]]
    return ByteConvNet(len(classes)).train(texts, np.searchsorted(classes, got["value"])), classes


def predict_language(docs: DataFrame, net: ByteConvNet | None, classes: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row.

    A null text or one without any letter is ``und`` with score 0.  With a single
    known language, every other text is of that language; with none, ``und``.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for t in texts:
            if net is None:
                best = [(0, 1.0)] * len(t)
            else:
                best = [(int(p.argmax()), float(p.max())) for p in net.predict_texts(t, WINDOW, STEP)]
            yield pd.DataFrame({"lang_pred": [classes[i] for i, _ in best], "score": [p for _, p in best]})

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(classes))
    made = free_name(docs, "predicted")
    found = docs.withColumn(made, predict("text")) if classes else docs.withColumn(made, F.lit(None).cast("struct<lang_pred:string,score:double>"))
    return found.withColumns({
        "lang_pred": F.when(known, F.col(f"{made}.lang_pred")).otherwise("und"),
        "score": F.when(known, F.col(f"{made}.score")).otherwise(0.0),
    }).drop(made)


def quality_score(net: ByteConvNet | None, classes: list[int]) -> Column:
    """Probability (0 to 1) that column ``text`` is of quality 1.

    Null counts as empty; an empty text is scored like a window of padding.  If all
    labels are alike, each text gets that label; without labels, 1.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([float(p[classes.index(1)]) for p in net.predict_texts(t, WINDOW, STEP)], dtype="float64")

    return F.lit(float(classes[0]) if classes else 1.0) if net is None else score("text")


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[ByteConvNet | None, list[int]]:
    """Learn ``labels.quality`` from the documents that are not held out."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("quality"))
    shares = label_shares(known, "quality")
    near = docs.select("doc_id", "text").filter(drawn(F.col("doc_id"), max(shares.values(), default=0.0)))  # texts of few others move
    return learn(near.join(sample_labelled(known, "quality", shares), "doc_id"), "quality")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    net, classes = learn(sample_labelled(known, "lang", label_shares(known, "lang")), "lang")
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), net, classes).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    net, classes = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(net, classes).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text scores as good; all columns stay as they are."""
    net, classes = learn_quality(docs, labels)
    score = free_name(docs, "score")
    return docs.withColumn(score, quality_score(net, classes)).filter(F.col(score) >= KEEP_SCORE).drop(score)
