"""Judging pages by their urls: fixed rules first, learned path templates for the rest.

The pages that the rules decide serve as labels, and so does what the other
pages say: one that names an unwanted trade counts as blocked, any other text
as allowed.  For each host a tree of path templates is grown segment by segment: where a place in the path takes
many values, such as numbers or titles, it becomes the wildcard ``*``.
Templates next to each other whose labels do not differ significantly are
judged together, and a template is rejected when its smoothed share of
blocked pages is high.  Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (action, host, path): the rule fits the host, its subdomains, and paths that begin so.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Trades, named in the text of a page, whose pages are unwanted.
UNWANTED = r"(?i)\b(casinos?|poker|jackpots?|roulette|slot machines?|(free|sports)[ -]bets?|betting|(cheap|diet)[ -]pills?|viagra|cialis|payday loans?|porn|xxx|escorts?)\b"
#: Scripts, styles, comments and tags; what is never closed goes up to the end.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"

#: Path segments that get a template of their own; deeper ones fall under ``**``.
DEPTH = 4
#: A place in the path is variable from this many values on, if they are also this share of its pages.
VARIABLE_VALUES = 12
VARIABLE_SHARE = 0.05
#: Share of blocked pages expected without any label, worth so many labelled pages.
PRIOR_SHARE = 0.2
PRIOR_PAGES = 5
REJECT_SHARE = 0.8
#: Two shares differ significantly beyond so many standard errors.
DIFFERENT = 1.96


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``action`` and ``rule``; else null."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(action).alias("action"), F.lit(name + start).alias("rule")),
        )
        for action, name, start in ordered
    ]
    return F.coalesce(*fits)


def names_unwanted_trade(html: Column) -> Column:
    """Whether the visible text of a page has one of the ``UNWANTED`` words; null if there is no text."""
    text = F.regexp_replace(html, MARKUP, " ")
    return F.when(text.rlike(r"\S"), text.rlike(UNWANTED))


def path_templates(pages: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Add ``template`` to ``pages`` (host, path, ...): the path with its variable segments as ``*``."""
    pages = pages.withColumns({"_segments": F.split(F.regexp_replace("path", "^/", ""), "/"), "template": F.lit("")})
    for level in range(depth):
        segment = F.get("_segments", F.lit(level))
        values = pages.where(segment.isNotNull()).groupBy("host", "template", segment.alias("_value")).agg(F.count("*").alias("n"))
        places = values.groupBy("host", "template").agg(F.count("*").alias("_values"), F.sum("n").alias("_pages"))
        places = places.where((F.col("_values") >= VARIABLE_VALUES) & (F.col("_values") >= VARIABLE_SHARE * F.col("_pages")))
        placed = pages.join(places.select("host", "template", F.lit("*").alias("_any")), ["host", "template"], "left")
        step = F.concat(F.lit("/"), F.coalesce("_any", segment))
        grown = F.when(segment.isNull(), F.col("template")).otherwise(F.concat("template", step))
        pages = placed.withColumn("template", grown).drop("_any").checkpoint()
    deeper = F.size("_segments") > depth
    return pages.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("_segments")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Judge each template from its labelled pages: ``host, template, blocked_share, rejected``.

    ``pages`` has ``host, template, blocked`` (null where unlabelled).  A
    template without labels is judged by all labelled ones under its parent; if there are
none, it keeps the expected share and is not rejected.
    """
    counts = pages.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("k"))
    counts = counts.withColumns(
        {"_parent": F.regexp_replace("template", "/[^/]*$", ""), "_share": F.when(F.col("n") > 0, F.col("k") / F.col("n"))}
    )
    # neighbours by share under one parent; a significant step begins a new group
    order = Window.partitionBy("host", "_parent").orderBy("_share", "template")
    n, k, m, j = F.col("n"), F.col("k"), F.lag("n").over(order), F.lag("k").over(order)
    pooled = (k + j + 1) / (n + m + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    starts = F.when((n == 0) | (m == 0) | m.isNull(), 1).when(k / n - j / m > DIFFERENT * error, 1).otherwise(0)
    grouped = counts.withColumn("_starts", starts).withColumn("_group", F.sum("_starts").over(order))
    together = Window.partitionBy("host", "_parent", "_group")
    siblings = Window.partitionBy("host", "_parent")
    blocked, labelled = (F.when(n == 0, F.sum(c).over(siblings)).otherwise(F.sum(c).over(together)) for c in ("k", "n"))
    share = (blocked + PRIOR_SHARE * PRIOR_PAGES) / (labelled + PRIOR_PAGES)
    return grouped.select("host", "template", share.alias("blocked_share")).withColumn("rejected", F.col("blocked_share") >= REJECT_SHARE)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url, html): ``page_id, host, path, rule, verdict, template``.

    ``verdict`` is ``allow`` or ``block``, the fitting rule's if there is one.
    A url that is null or has no ``://`` has an empty host and path and is
    judged like any other template.  Without a column ``html`` only the rules give labels.
    """
    url = F.col("url").cast("string")
    unwanted = names_unwanted_trade(F.col("html").cast("string")) if "html" in pages.columns else F.lit(None).cast("boolean")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), unwanted.alias("_unwanted"))
    parts = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("blocked", F.coalesce(F.col("_rule.action") == "block", "_unwanted")).drop("_unwanted")
    templates = path_templates(parts)
    judged = templates.join(template_verdicts(templates), ["host", "template"], "left")
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    verdict = F.coalesce(F.col("_rule.action"), learned).alias("verdict")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict, "template")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page by its url."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
