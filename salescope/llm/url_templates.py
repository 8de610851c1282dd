"""Judge page urls by listed rules and by the purity of their path templates.

Each host's paths form a tree, which is walked from branching to branching down to its
deepest paths.  Numbers are made alike, and branches whose share of bad urls does not differ
clearly from their siblings' are merged under a wildcard.  What remains are templates such
as ``/news/*``; a template is rejected when its share of bad urls, smoothed towards that of
its host and of clean urls at large, reaches one half.

Which urls are bad is learned from the verdicts of the listed rules, from labelled urls
where there are any, and from suspicious words in all other urls.

Only Spark's own functions run here, and everything after the first count works on
distinct paths, not on pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import read_table, stored

# (host, path, verdict): a rule fits its host and all subdomains where the path starts so.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# Words in a host or path that label a url as suspicious.
SUSPICIOUS_WORDS = """adult ads bet bets betting bingo casino cialis escort gambling jackpot lottery malware payday
    phishing pills poker porn sex slots spam viagra warez xxx""".split()
# Standard errors by which a branch must differ from its siblings.
BRANCH_DISTANCE = 3.0
# Weight (in pages) and suspicious share that a template starts from.
PRIOR_PAGES, PRIOR_SHARE = 2.0, 0.1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without a ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments() -> Column:
    """All segments of the path, with digits made alike."""
    return F.split(F.regexp_replace(F.regexp_replace("path", r"^/+|/+$", ""), r"\d+", "#"), "/+")


def _generalise(paths: DataFrame) -> DataFrame:
    """Extend the templates of ``paths`` down to their next branching: by the segment there if
    its branch differs clearly from its siblings taken together, and else by a wildcard.

    ``paths`` also has the pages (all_n) and bad pages (all_bad) of its template, and the
    first and last of the template's rests of paths in order (least, most).
    """
    # What the first and the last have in common at their start, all between them have too.
    alike = F.zip_with("least", "most", lambda a, b: a.eqNullSafe(b))
    paths = paths.withColumn("common", (F.array_position(alike, F.lit(False)) - 1).cast("int")) \
        .withColumn("segment", F.coalesce(F.get("rest", F.col("common")), F.lit("")))
    branch = ["host", "template", "segment"]
    share = (F.col("all_bad") + PRIOR_SHARE) / (F.col("all_n") + 1)
    distance = F.abs(F.col("branch_bad") / F.col("branch_n") - share) / F.sqrt(share * (1 - share) / F.col("branch_n"))
    named = paths.groupBy(*branch, "all_n", "all_bad").agg(F.sum("n").alias("branch_n"), F.sum("bad").alias("branch_bad")) \
        .select(*branch, F.when(distance >= BRANCH_DISTANCE, F.col("segment")).otherwise("*").alias("name"))
    return paths.join(named, branch).select(
        "host", "segments", "n", "bad", F.slice("rest", F.col("common") + 2, F.size("rest")).alias("rest"),
        F.concat("template", F.slice("rest", F.lit(1), F.col("common")), F.array("name")).alias("template"))


def path_templates(urls: DataFrame) -> DataFrame:
    """Template of every distinct path of ``urls`` with its purity.

    ``urls`` needs host, path, bad and by_rule: whether a rule for a part of the host says so,
    which tells nothing about its other parts.  Returns host, segments (normalised), template
    (its segments; all below them are wildcards) and bad_share.
    """
    bad = F.sum(F.col("bad").cast("long"))
    open_n, open_bad = F.count_if(~F.col("by_rule")), F.count_if(~F.col("by_rule") & F.col("bad"))
    paths = stored(urls.select("host", "bad", "by_rule", _segments().alias("segments")).groupBy("host", "segments")
                   .agg(F.count("*").alias("n"), bad.alias("bad"), open_n.alias("open_n"), open_bad.alias("open_bad")), "url-paths")
    hosts = paths.groupBy("host").agg(
        ((F.sum("open_bad") + PRIOR_PAGES * PRIOR_SHARE) / (F.sum("open_n") + PRIOR_PAGES)).alias("host_share"))
    paths = paths.select("host", "segments", "n", "bad", F.col("segments").alias("rest"),
                         F.array().cast("array<string>").alias("template"))
    finished = []
    while True:
        # Where all pages or none are bad, no branch can differ from its siblings.
        mixed = (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_n")) & (F.col("least") != F.col("most"))
        groups = stored(paths.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.min("rest").alias("least"), F.max("rest").alias("most"))
            .withColumn("mixed", mixed), "url-templates")
        grouped = paths.join(groups, ["host", "template"])
        finished.append(grouped.where("NOT mixed").select("host", "segments", "template", "all_n", "all_bad"))
        if groups.where("mixed").isEmpty():
            break
        paths = stored(_generalise(grouped.where("mixed")), "url-paths")
    return reduce(DataFrame.unionByName, finished).join(hosts, "host").select(
        "host", "segments", "template",
        ((F.col("all_bad") + PRIOR_PAGES * F.col("host_share")) / (F.col("all_n") + PRIOR_PAGES)).alias("bad_share"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               suspicious_words: list[str] | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every page.

    The longest fitting rule decides; other urls are blocked if their path template is
    rejected.  ``labelled`` holds further urls to learn from (url, bad).  Urls that are null or without ``://`` have an empty host and path and are
    allowed.  Columns of ``pages`` named like the added ones are replaced.
    """
    host, path = url_parts("url")
    words = "|".join(suspicious_words or SUSPICIOUS_WORDS)
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path}) \
        .withColumn("_rule", _matching_rule(RULES if rules is None else rules))
    suspicious = F.concat("host", F.lower("path")).rlike(rf"(?<![a-z])(?:{words})(?![a-z])")
    by_rule = F.col("_rule").isNotNull()
    known = judged.select("host", "path", F.when(by_rule, F.col("_rule.verdict") == "block").otherwise(suspicious).alias("bad"),
                          by_rule.alias("by_rule"))
    if labelled is not None:
        known = known.unionByName(labelled.where("bad IS NOT NULL").select(
            host.alias("host"), path.alias("path"), F.col("bad").cast("boolean").alias("bad"), F.lit(False).alias("by_rule")))
    templates = path_templates(known.where("host <> ''"))
    rejected = templates.where("bad_share >= 0.5").select("host", "segments", F.lit(True).alias("_rejected"))
    keyed = judged.withColumn("_segments", _segments())
    same = [keyed["host"] == rejected["host"], keyed["_segments"] == rejected["segments"]]
    return keyed.join(rejected, same, "left").select(
        *(keyed[c] for c in judged.columns if c != "_rule"), F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_rejected"), "block"), F.lit("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: verdict on the url of every page of the pages table."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
