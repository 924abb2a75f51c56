"""Exact de-duplication against a digest index that persists between deliveries.

The index is a table of text digests, bucketed and sorted by digest.  A new
delivery is reduced to one row for each digest, merge-joined with the index to
find what is new, and appended.  Texts are hashed once and never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table, stored, stored_with_row_id
from headway.session import new_output_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, as 32 bytes.  Null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """Digests seen so far, each with the doc_id that stays for it.

    ``path`` may hold an index from an earlier session; it must then have been made
    with the same number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet LOCATION '{path}' "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )

    def add(self, delivery: DataFrame) -> None:
        """Append the digests of (doc_id, digest) rows that the index lacks; of equal
        texts in one delivery the largest doc_id stays."""
        own = stored(delivery.groupBy("digest").agg(F.max("doc_id").alias("keep_id")), "delivered_digests")  # one row per digest before the join
        new = own.hint("merge").join(self.spark.table(self.table), "digest", "left_anti")
        new = stored(new, "new_digests")  # a table cannot be read and appended to at once
        new.repartition(self.buckets, "digest").select("digest", "keep_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """All entries, read as plain files: joins with them may then split a frequent digest."""
        return self.spark.read.schema("digest binary, keep_id bigint").parquet(self.path)


def mark_duplicates(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """For each (row_id, doc_id, digest) row already in the index: keep_id, group_size and kept.

    Where the row that stays was delivered several times, one of its copies is kept.
    """
    last = F.max(F.struct("doc_id", "row_id")).alias("last")
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"), last).join(index.entries(), "digest")
    keep_row = F.when(F.col("last.doc_id").eqNullSafe(F.col("keep_id")), F.col("last.row_id"))
    sizes = stored(sizes.select("digest", "keep_id", "group_size", keep_row.alias("keep_row")), "digest_groups")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.coalesce(F.col("row_id") == F.col("keep_row"), F.lit(True))
    return digests.join(sizes, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a fresh index, newest ids first, and say which stay.

    The first text of its kind to arrive is the one that stays, so the half with the
    larger ids is delivered before the other.  Rows without an id come last.
    """
    docs = read_table(spark, data_dir, "documents")
    digests, _ = stored_with_row_id(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    ends = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = sum(x or 0 for x in ends) // 2
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    index = DigestIndex(spark, new_output_dir(spark, "digest_index"))
    for delivery in (digests.filter(newer), digests.filter(~newer)):
        index.add(delivery)
    return mark_duplicates(digests, index)
