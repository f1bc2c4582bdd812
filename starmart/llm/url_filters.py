"""Filtering captures by the domain lists that were in force when they were fetched.

Lists change, and a page should be judged by the entries of its own day. Dated
changes of a list become intervals in which an entry was valid, and an as-of
join finds for each host and day the entries that were valid then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import written


def host_of(url: str) -> Column:
    """The lower-case host of a URL without port, user and final dot; null if it has none. An IPv6
    address keeps its brackets."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#\s]*\]|[^/?#:\s\[]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity(changes: DataFrame) -> DataFrame:
    """``domain, category, valid_from, valid_to`` from dated changes ``domain, category, changed_on,
    listed``. An entry is valid from the day it is listed to the day before it is
    taken off, or without end. If a day has both changes, the listing counts."""
    daily = changes.where("domain is not null and changed_on is not null").groupBy(
        F.lower("domain").alias("domain"), "category", "changed_on").agg(F.bool_or("listed").alias("listed"))
    following = F.lead("changed_on").over(Window.partitionBy("domain", "category").orderBy("changed_on"))
    return daily.withColumn("_next", following).where("listed").select(
        "domain", "category", F.col("changed_on").alias("valid_from"), F.date_sub("_next", 1).alias("valid_to"))


def filtered(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_on: str = "fetched_on") -> DataFrame:
    """``captures`` with ``host``, ``blocked``, ``matched_domain`` (the longest valid entry that is
    the host or a parent of it) and ``categories`` (of all valid entries, sorted) added.

    Each host and day is judged once, so a host with very many captures costs no
    more than another. Intervals are joined by month, so an entry that changed
    often isn't compared with every day. Without host or date nothing matches."""
    names = [c for c in captures.columns if c not in ("host", "blocked", "matched_domain", "categories")]
    named = captures.select(*names, host_of(url).alias("host"))
    days = written(named.select("host", F.col(fetched_on).cast("date").alias("_day")).dropna().distinct(), "host_days")
    first, last = days.agg(F.min("_day"), F.max("_day")).first()
    parts = F.split("host", r"\.")
    longest = changes.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    shortest = F.greatest(F.size(parts) - F.lit(longest - 1), F.lit(1))  # parents with more labels than any entry can't match
    domains = F.transform(F.sequence(shortest, F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    asked = days.select("host", "_day", F.trunc("_day", "month").alias("month"), F.explode(domains).alias("domain"))
    begin = F.greatest("valid_from", F.lit(first).cast("date"))
    end = F.least(F.coalesce("valid_to", F.lit(last).cast("date")), F.lit(last).cast("date"))
    months = F.sequence(F.trunc(begin, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    entries = validity(changes).where(begin <= end).withColumn("month", F.explode(months))
    valid = (F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") <= F.col("valid_to")))
    verdicts = asked.join(entries, ["domain", "month"]).where(valid).groupBy("host", "_day").agg(
        F.max_by("domain", F.length("domain")).alias("matched_domain"), F.array_sort(F.collect_set("category")).alias("categories"))
    verdicts = written(verdicts, "host_verdicts").withColumnRenamed("host", "_host")
    same = (F.col("host") == F.col("_host")) & (F.col(fetched_on).cast("date") == F.col("_day"))
    return named.join(verdicts, same, "left").select(
        *names, "host", F.col("matched_domain").isNotNull().alias("blocked"), "matched_domain", "categories")
