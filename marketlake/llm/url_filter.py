"""URL filter: hand-written rules first, then a path-template tree learned from labelled pages.

Each host has a tree of path segments. From the root down, branches become one wildcard where they are
rare (few pages of their own) or where their labelled pages look statistically like those of their siblings.
Numbers count as one branch. The tree goes as deep as paths do, but few pages that share a template are not
told apart further. The remaining paths of the tree are templates. A template is rejected when the
share of good pages under it, smoothed towards the share of all labelled pages, is too low.

The tree is built from page counts per path shape, so its size follows the number of shapes, not of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
WILDCARD = "*"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as written, or null. A rule is a host and the start of a path."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def path_shape(path: Column) -> Column:
    """A path without its first slash and with all numbers as ``#``."""
    return F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#")


def _generalise(shapes: DataFrame, level: int, rare: float, similar: float) -> DataFrame:
    """Extend each shape's ``template`` by one segment, literal or wildcard."""
    segment = "segment"
    shapes = shapes.withColumn(segment, F.get("segments", F.lit(level)))
    counts = [F.sum(name).alias(name) for name in ("pages", "good", "bad")]
    branches = shapes.groupBy("host", "template", segment).agg(*counts)
    parents = branches.groupBy("host", "template").agg(
        F.count("*").alias("branches"), *(F.sum(name).alias(f"all_{name}") for name in ("good", "bad"))
    )
    seen, others = F.col("good") + F.col("bad"), F.col("all_good") + F.col("all_bad") - F.col("good") - F.col("bad")
    share = F.col("all_good") / F.greatest(F.col("all_good") + F.col("all_bad"), F.lit(1))
    own, rest = F.col("good") / F.greatest(seen, F.lit(1)), (F.col("all_good") - F.col("good")) / F.greatest(others, F.lit(1))
    noise = F.sqrt(share * (1 - share) * (1 / F.greatest(seen, F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    alike = (seen == 0) | (others == 0) | (F.abs(own - rest) <= similar * noise)
    wild = (F.col("branches") > 1) & ((F.col("pages") < rare) | alike)
    choice = branches.join(parents, ["host", "template"]).select(
        "host", "template", segment, F.when(wild, F.lit(WILDCARD)).otherwise(F.col(segment)).alias("chosen")
    )
    return (
        shapes.join(choice, ["host", "template", segment])
        .withColumn("template", F.when(F.col("chosen") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "chosen")))
        .drop("chosen", segment)
    )


def _mark_open(shapes: DataFrame, level: int, rare: float) -> DataFrame:
    """Mark the shapes whose templates go on: they have a segment at this level, and enough pages share their template."""
    nodes = shapes.groupBy("host", "template").agg((F.sum("pages") >= rare).alias("frequent"))
    return shapes.join(nodes, ["host", "template"]).withColumn("open", F.col("frequent") & (F.size("segments") > level)).drop("frequent")


def learn_templates(
    pages: DataFrame, rare: float = 3.0, similar: float = 1.96, weight: float = 10.0, least_good: float = 0.5
) -> DataFrame:
    """Templates and verdicts of all path shapes, from ``host``, ``path`` and ``good`` (true, false or null).

    Branches with fewer than ``rare`` pages are merged, and so are branches whose share of good pages is within
    ``similar`` standard errors of their siblings'. ``weight`` is how many pages the overall
    share counts for in the smoothing, and templates below ``least_good`` are blocked. Without any labels all
    templates are allowed.
    """
    ensure_shared_dir(pages.sparkSession)
    counted = pages.select("host", path_shape(F.col("path")).alias("shape"), "good").groupBy("host", "shape")
    counted = counted.agg(F.count("*").alias("pages"), F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counted = checkpointed(counted.select("*", F.split("shape", "/").alias("segments"), F.lit("").alias("template")))
    overall = counted.agg(F.sum("good"), F.sum("bad")).first()
    good, bad = overall[0] or 0, overall[1] or 0
    prior = good / (good + bad) if good + bad else 1.0

    marked, level = checkpointed(_mark_open(counted, 0, rare)), 0
    shapes = marked.where("not open")
    while not (left := marked.where("open")).isEmpty():
        marked = checkpointed(_mark_open(_generalise(left, level, rare, similar), level + 1, rare))
        shapes, level = shapes.unionByName(marked.where("not open")), level + 1
    purity = (F.sum("good") + weight * prior) / (F.sum("good") + F.sum("bad") + weight)
    templates = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return shapes.select("host", "shape", "template").join(templates, ["host", "template"]).withColumn(
        "judged", F.when(F.col("purity") < least_good, F.lit("block")).otherwise(F.lit("allow"))
    )


def filter_urls(pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, **options) -> DataFrame:
    """Judge every url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    ``labels`` has one row per judged page with ``page_id`` and the boolean ``good``; rows repeated for a
    page count as good only if all are. The longest rule that fits decides; elsewhere the template does. A url
    that is null or has no ``://`` has an empty host and path and is judged like any other.
    """
    sites = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = labels.groupBy("page_id").agg(F.min("good").alias("good"))
    templates = learn_templates(sites.join(known, "page_id", "left"), **options)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*(F.when(F.col("rule") == text, F.lit(verdict)) for text, verdict in rules), F.col("judged"))
    return (
        sites.select("*", path_shape(F.col("path")).alias("shape"), rule.alias("rule"))
        .join(templates, ["host", "shape"])
        .select("page_id", "host", "path", "rule", by_rule.alias("verdict"), "template", "purity")
    )


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all pages, learned from the quality labels of the documents their urls end with."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    quality = spark.read.parquet(table_path(tables_dir, "labels"))
    number = F.regexp_extract(url_path(F.col("url")), r"([0-9]{1,18})[^0-9/]*/?$", 1).try_cast("long")
    labels = (
        pages.withColumn("doc_id", number)
        .join(quality, "doc_id")
        .select("page_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    )
    return filter_urls(pages, labels)
