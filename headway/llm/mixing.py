"""Mix sources to target weights by weighted sampling without replacement.

Every source is used whole as often as its target allows.  The rest of the
target is filled in the order of exponential keys, which favour documents of
higher quality weight.  The last document is taken whole or not at all, whichever
comes nearer the target.  The plan of words per document (``document_mix``) may also give
a document just the words still missing, where both miss the target by too much.  Sums over keys are taken over narrow key ranges first, so
that only the one range of each source that holds its cut is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
"""Weights of the sources in code-point order, repeating."""
MOST_EPOCHS = 3
NEAR = 0.001
"""Share of its target by which a source may miss it so that no document is cut."""
RANGE_ROWS = 250_000
"""Documents that one key range of the largest source should have at most, about."""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1, falling with the share of signs that prose hardly uses."""
    size = F.greatest(F.length(text), F.lit(1))
    signs = size - F.length(F.translate(text, "!#$%&*+/<=>@[]^_{|}~", ""))
    return F.coalesce(F.greatest(1 - 5 * signs / size, F.lit(0.1)), F.lit(0.1))


def sample_key(doc_id: Column, text: Column, seed: int) -> Column:
    """Exponential variable with the quality weight as its rate, from a hash of the row."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality_weight(text)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """(source, source_size) -> the same with ``target``.

    The total is shared out by weight; no source gets more than ``most`` times its
    size, and what it leaves goes to the others by weight.  With sources in the order
    of size over weight, those that hit their limit come first.  One row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    limits = limits.withColumn("level", (F.sum("source_size").over(everything) - before) / F.sum("weight").over(rest))
    open_level = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    limits = limits.withColumn("level", F.max(open_level).over(everything))
    return limits.select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def source_cuts(measured: DataFrame, near: float = NEAR) -> DataFrame:
    """(source, size, key) -> one row per source: size, target, whole epochs, and the
    key up to which documents are used once more; rows at that very key share
    ``cut_words`` by size, which is all of their words or none where that misses the target by at most its share ``near``."""
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    most_rows = sizes.agg(F.max("n")).first()[0] or 0
    ranges_per_octave = max(64, -(-most_rows // RANGE_ROWS))
    key_range = F.floor(F.log2("key") * ranges_per_octave)
    sources = stored(source_targets(sizes.drop("n")), "source_targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("epochs", whole.cast("long"))
    sources = sources.withColumn("left", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    def cut(sums: DataFrame, by: str) -> DataFrame:
        """The place in the order of ``by`` where a source's words reach ``left``, and what is left there."""
        s = sums.join(sources.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        s = s.withColumn("before", before + F.coalesce(F.col("skipped"), F.lit(0)))
        return s.filter((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("size")))

    by_range = measured.groupBy("source", key_range.alias("key_range")).agg(F.sum("size").alias("size")).withColumn("skipped", F.lit(0))
    at_range = stored(cut(by_range, "key_range").select(F.col("source").alias("of"), F.col("key_range").alias("cut_range"), F.col("before").alias("skipped")), "cut_ranges")
    inside = measured.withColumn("key_range", key_range).join(at_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("cut_range")))
    by_key = inside.groupBy("source", "key").agg(F.sum("size").alias("size"), F.max("skipped").alias("skipped"))
    at_key = cut(by_key, "key").select(F.col("source").alias("of"), F.col("key").alias("cut_key"), (F.col("left") - F.col("before")).alias("cut_words"), F.col("size").alias("cut_size"))
    cuts = sources.join(at_key, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "left")
    missing, over = F.col("cut_words"), F.col("cut_size") - F.col("cut_words")
    uncut = F.when(over <= missing, F.col("cut_size")).otherwise(0)
    cuts = cuts.withColumn("cut_words", F.when(F.least(missing, over) <= near * F.col("target"), uncut).otherwise(missing))
    return stored(cuts, "source_cuts")


def words_taken(size: Column, key: Column) -> Column:
    """Words that the mix takes of a document, from the columns of ``source_cuts``."""
    more = F.when(key < F.col("cut_key"), size).when(key == F.col("cut_key"), F.floor(F.col("cut_words") * size / F.col("cut_size"))).otherwise(0)
    return (F.col("epochs") * size + more).cast("long")


def document_mix(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, data_dir, "documents")
    measured = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), sample_key(F.col("doc_id"), F.col("text"), seed).alias("key")), "measured")
    cuts = source_cuts(measured).withColumnRenamed("source", "of")
    mixed = measured.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("doc_id", "size", "source_size", "target", words_taken(F.col("size"), F.col("key")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them, always whole, with
    their columns as they are.  The last document of a source is in or out, whichever comes
    nearer the target.  Documents without words are in no mix.
    """
    size, key = word_count(F.col("text")), sample_key(F.col("doc_id"), F.col("text"), seed)
    cuts = source_cuts(stored(docs.select("source", size.alias("size"), key.alias("key")), "measured"), near=float("inf"))
    mixed = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), key.alias("key"))
    mixed = mixed.join(cuts, F.col("doc.source").eqNullSafe(F.col("source")))
    mixed = mixed.withColumn("taken", words_taken(F.col("size"), F.col("key"))).filter("taken > 0")
    mixed = mixed.select("doc", F.explode(F.expr("sequence(1L, taken DIV size)")))
    return mixed.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns))
