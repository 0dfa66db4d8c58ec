"""Judge captured URLs by the list entries that were active when they were fetched.

A dated entry holds from its day until the next entry for the same pattern, so
a history of changes becomes validity intervals. Every capture is joined, by
the patterns that could match its URL and the month it was fetched in, to the
intervals of that month, of which it keeps the one that covers the fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("block", "allow", "remove")


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL, without user, port and final dot; empty if there is none."""
    authority = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#\\]*)", 1)
    bare = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":\d*$", "")
    return F.regexp_replace(F.lower(bare), r"\.$", "")


def patterns_of(url: Column) -> Column:
    """All patterns that match a URL: its host and every parent domain, and its host with each leading part of the path.

    ``a.b.org/x/y?z`` gives a.b.org, b.org, org, a.b.org/x and a.b.org/x/y.
    """
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#\\]*/([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    pages = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(pages, F.array().cast("array<string>")))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, action, since, until) from dated entries (pattern, action, listed_at).

    An entry ends when the next one for its pattern begins; the last has no
    end (NULL). Of entries for one pattern and time, "block" goes before
    "allow" and that before "remove". Removals only end what was before.
    Patterns are lower-cased up to the first slash. Entries with a NULL or an
    unknown action are ignored.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    domain = F.lower(F.substring_index("pattern", "/", 1))
    pattern = F.concat(domain, F.expr("substring(pattern, length(substring_index(pattern, '/', 1)) + 1)"))
    known = entries.where(F.col("pattern").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin(*ACTIONS))
    single = known.groupBy(pattern.alias("pattern"), F.col("listed_at").alias("since")).agg(F.min(F.struct(rank.alias("rank"), "action")).alias("first"))
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return single.select("pattern", F.col("first.action").alias("action"), "since", following.alias("until")).where("action <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, blocked, pattern and listed_at of every different capture.

    The longest active pattern decides, at equal length the first by code
    point; without one, or with a NULL or hostless URL or a NULL fetch time, a
    capture isn't blocked and pattern and listed_at are NULL. Repeated captures
    give one row. ``captures`` has page_id, url and fetched_at.
    """
    month = lambda time: F.year(time) * 12 + F.month(time)
    intervals = validity_intervals(entries)
    latest = captures.agg(F.max("fetched_at").alias("latest"))
    # Intervals without an end reach to the last capture.
    ended = intervals.crossJoin(F.broadcast(latest)).where("since <= latest")
    ended = ended.withColumn("month", F.explode(F.sequence(month(F.col("since")), month(F.least(F.coalesce("until", "latest"), "latest")))))
    asked = captures.select("page_id", "url", "fetched_at", month(F.col("fetched_at")).alias("month"),
                            F.explode_outer(patterns_of(F.col("url"))).alias("pattern"))
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    matched = asked.join(ended.drop("latest"), ["pattern", "month"], "left").withColumn("active", F.coalesce(active, F.lit(False)))
    best = F.min(F.when(F.col("active"), F.struct((-F.length("pattern")).alias("order"), "pattern", "action", "since"))).alias("best")
    return matched.groupBy("page_id", "url", "fetched_at").agg(best).select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
        F.col("best.pattern").alias("pattern"), F.col("best.since").alias("listed_at"))
