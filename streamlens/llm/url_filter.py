"""URL filtering by host rules and, where none fits, by path templates learned per host.

Each host's paths form a tree of segments. Segments with digits become wildcards; where a
node's labelled branches are blocked about equally often, its branches merge into one
wildcard too. A template is rejected when the smoothed share of blocked URLs among its
labelled ones is high. The labels are the verdicts of the rules themselves, so a host that
rules judge in many places is judged the same way in the places they miss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources.tables import broadcast_checked, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path prefix, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

RULE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
)
SELECT page_id, host, path,
       CASE WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
            WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
            WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
            WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/'
       END AS rule
FROM split
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host (A-Z lower-cased) and its path; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits columns ``host`` and ``path``; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def wildcard_at(segments: str, level: int) -> Column:
    """The array ``segments`` with ``*`` in place of its entry number ``level`` (from 1)."""
    return F.concat(
        F.slice(segments, 1, level - 1), F.array(F.lit("*")), F.slice(segments, level + 1, F.size(segments))
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    depth: int = 3,
    branches: int = 3,
    likeness: float = 0.2,
    purity: float = 0.8,
) -> DataFrame:
    """Give every row of ``pages`` a verdict on its ``url``.

    Returns ``page_id, host, path, rule, verdict, template``. The longest rule that fits
    decides; otherwise the URL's template does. Templates keep the first ``depth`` path
    segments. A node's branches merge when at least ``branches`` of them have labels and their
    blocked shares differ by at most ``likeness``. A template is blocked from a smoothed share
    of ``purity`` on; templates without labels are allowed, as are null and malformed URLs.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rule, says = matching_rule(rules)
    segments = F.slice(F.split(F.regexp_replace("path", "^/", ""), "/"), 1, depth)
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumns({"rule": rule, "says": says})
        .withColumn("shape", F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)))
    )
    shapes = urls.groupBy("host", "shape").agg(
        F.count("says").alias("labelled"), F.count_if(F.col("says") == "block").alias("blocked")
    )
    tree = shapes.withColumn("template", F.col("shape"))
    share = (F.sum("blocked") + 0.5) / (F.sum("labelled") + 1)
    for level in range(1, depth + 1):
        above = F.slice("template", 1, level - 1).alias("above")
        child = tree.groupBy("host", above, F.get("template", F.lit(level - 1)).alias("segment")).agg(
            F.sum("labelled").alias("labelled"), share.alias("share")
        )
        known = F.when(F.col("labelled") > 0, F.col("share"))
        merged = (
            child.groupBy("host", "above")
            .agg(F.count(known).alias("n"), (F.max(known) - F.min(known)).alias("spread"))
            .where((F.col("n") >= branches) & (F.col("spread") <= likeness))
            .select("host", "above", F.lit(True).alias("merge"))
        )
        merge = F.col("merge") & (F.size("template") >= level)
        tree = (
            tree.withColumn("above", above)
            .join(merged, ["host", "above"], "left")
            .withColumn("template", F.when(merge, wildcard_at("template", level)).otherwise(F.col("template")))
            .drop("above", "merge")
        )
    impure = (F.sum("blocked") + 0.5) / (F.sum("labelled") + 1) >= purity
    judged = tree.groupBy("host", "template").agg(impure.alias("reject"))
    verdicts = tree.join(judged, ["host", "template"]).select(
        "host", "shape", "reject", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template")
    )
    return urls.join(broadcast_checked(verdicts), ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("says", F.when(F.col("reject"), "block").otherwise("allow")).alias("verdict"),
        "template",
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages may be used, judged by their URLs."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"))
