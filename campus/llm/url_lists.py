"""Filtering captured URLs by the lists in force when they were fetched.

Dated additions to and removals from block lists become intervals of validity.
An as-of join then asks for every capture which lists held its host, or a parent
domain of it, on the day it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each list held each domain: list_name, domain, valid_from and valid_until.

    ``entries`` has list_name, domain, action (``add`` or ``remove``) and
    listed_on, a date. An interval includes its first day and excludes its last;
    the last is null while the entry stands. A removal takes effect on its day,
    also if the domain is added on the same day. Entries that lack any of the
    four columns are left out.
    """
    history = Window.partitionBy("list_name", "domain").orderBy("listed_on")
    # One row a day, so a domain's history is bounded by the days it spans.
    return (entries.select("list_name", host_key(F.col("domain")).alias("domain"), "action",
                           F.col("listed_on").cast("date").alias("listed_on")).dropna()
            .groupBy("list_name", "domain", "listed_on").agg(F.max("action").alias("action"))
            .withColumn("valid_until", F.lead("listed_on").over(history))
            .filter(F.col("action") == "add")
            .select("list_name", "domain", F.col("listed_on").alias("valid_from"), "valid_until"))


def host_key(host) -> F.Column:
    return F.regexp_replace(F.lower(F.trim(host)), r"\.+$", "")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any other columns) with blocked and lists.

    ``lists`` names the lists that held the URL's host or a parent domain on the
    day of the fetch, sorted and joined by commas. A capture without a time, or
    with a URL that has no host, is not blocked. Existing columns ``blocked`` and
    ``lists`` are replaced.
    """
    seen = captures.drop("blocked", "lists").withColumns({
        "host_": host_key(F.try_parse_url("url", F.lit("HOST"))), "day_": F.col("fetched_at").cast("date")})
    labels = F.split("host_", r"\.")
    # A host that fills a large share of the captures is looked up once a day.
    visits = (seen.select("host_", "day_").dropna().distinct()
              .select("host_", "day_", F.explode(F.transform(
                  F.sequence(F.lit(1), F.size(labels)),
                  lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain")))
    blocked = (visits.join(validity_intervals(entries), "domain")
               .filter((F.col("valid_from") <= F.col("day_"))
                       & (F.col("valid_until").isNull() | (F.col("day_") < F.col("valid_until"))))
               .groupBy("host_", "day_").agg(F.array_join(F.array_sort(F.collect_set("list_name")), ",").alias("lists")))
    return (seen.join(blocked, ["host_", "day_"], "left").drop("host_", "day_")
            .withColumns({"blocked": F.col("lists").isNotNull(), "lists": F.coalesce("lists", F.lit(""))}))
