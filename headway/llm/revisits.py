"""Resolve "not modified" revisit records of a web archive.

A revisit record has no body: the server said that an earlier response still
holds.  It is joined as of its time to the latest earlier full response of the
same canonical URL, if that response's validators agree, and takes over its
headers, updated by those that such an answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.tables import stored

FIXED_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
"""Headers that describe the stored body; a "not modified" answer does not change them."""


def canonical_url(url: Column) -> Column:
    """One spelling per page: scheme and default port, ``www.``, fragment and a slash at
    the end do not count, the host is in lower case and the query's parts are sorted."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:www\.)?([^/?]*)([^?]*)\??(.*)$"
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, parts, 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, parts, 2), r"/+$", "")
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(plain, parts, 3), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that become equal, the last in order stays.  Null counts as no headers."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.expr("map()").cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def merged_headers(stored_headers: Column, answer: Column) -> Column:
    """The stored response's headers, replaced or joined by the answer's, but for those in ``FIXED_HEADERS``."""
    new = F.map_filter(answer, lambda k, _: ~k.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored_headers, lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, url, captured_at, is_revisit, headers) -> one row per record.

    ``outcome`` is ``response`` for full responses; for revisits it is ``resolved``,
    ``changed`` (the latest earlier response has another ETag or, where one of the two has
    none, another Last-Modified; without either there is nothing to disagree) or ``no_response`` (none is earlier, or URL or time are null).
    ``response_id`` names the record that holds the body.  ``headers`` are the merged ones
    where a revisit is resolved, else its own.  Of responses at one time the largest
    record_id counts; a response at the revisit's own time is not earlier.

    One URL may have any number of records: they are dealt into ranges of (URL, time),
    searched range by range, and the last response of earlier ranges is carried over.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("page"), "captured_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"), lower_keys(F.col("headers")).alias("headers"))
    dated = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    rows = rows.withColumn("response", F.when(dated & ~F.col("is_revisit"), F.struct("record_id", "headers")))
    # at one time revisits come first, so that the responses before a row in this order are those earlier in time
    order = [F.col("captured_at"), F.col("is_revisit").desc(), F.col("record_id")]
    rows = stored(rows.repartitionByRange("page", *order).withColumn("part", F.spark_partition_id()), "captures")

    before = (Window.unboundedPreceding, -1)
    newest = F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id"))).alias("newest")
    carried = rows.filter(F.col("page").isNotNull()).groupBy("page", "part").agg(newest)
    carried = carried.withColumn("carried", F.last("newest", ignorenulls=True).over(Window.partitionBy("page").orderBy("part").rowsBetween(*before)))
    carried = stored(carried.filter("carried is not null").drop("newest"), "carried_responses")
    found = F.last("response", ignorenulls=True).over(Window.partitionBy("part", "page").orderBy(*order).rowsBetween(*before))
    rows = rows.withColumn("found", found).join(carried, ["page", "part"], "left")
    rows = rows.withColumn("found", F.when(dated, F.coalesce("found", "carried")))

    old, new = F.col("found.headers"), F.col("headers")
    tags, dates = ([h[name] for h in (old, new)] for name in ("etag", "last-modified"))
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(~F.col("is_revisit"), "response").when(F.col("found").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    rows = rows.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return rows.select(
        "record_id", "page", "captured_at", "outcome",
        F.when(resolved, F.col("found.record_id")).when(~F.col("is_revisit"), F.col("record_id")).alias("response_id"),
        F.when(resolved, merged_headers(old, new)).otherwise(new).alias("headers"),
    )
