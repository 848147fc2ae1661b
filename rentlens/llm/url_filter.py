"""URL filters: curated rules first, mined ones for the rest.

A curated rule names a host and the beginning of a path. URLs that no such rule
covers are judged by association rules: FP-growth finds combinations of URL
tokens (host parts, path parts, parameters) that many bad pages share, and those
that few good pages have become rules. Rules that a shorter rule makes needless go. The rest are indexed by their rarest
token, so a URL meets only rules whose rarest token it has.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.staging import in_sample, staged
from rentlens.operators.relational import checked_broadcast

#: Verdict, host and beginning of the path.
CURATED = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: A combination needs this many bad pages, this share of all bad pages, and this
#: share of bad ones among all pages that have it.
LEAST_PAGES, LEAST_SHARE, LEAST_CONFIDENCE = 20, 0.005, 0.8


def url_parts(url) -> tuple:
    """Host (A-Z in lower case) and path of a URL column; both are empty for a
    null or a text without ``://``."""
    pick = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(pick(1), ascii_uppercase, ascii_lowercase), pick(2)


def url_tokens(url):
    """Distinct tokens of a URL column, marked by where they stand."""
    host, path = url_parts(url)
    marked = lambda mark, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        marked("host ", F.split(host, r"[.\-]")), marked("path ", F.split(path, r"[/.\-_]")), marked("query ", F.split(query, r"[&=]"))
    ))


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls (tokens, ...)`` with each ``rule`` of ``rules (rarest, all,
    ...)`` all of whose tokens it has."""
    index = rules.groupBy("rarest").agg(F.collect_list(F.struct(*[c for c in rules.columns if c != "rarest"])).alias("rules"))
    return (urls.withColumn("rarest", F.explode("tokens")).join(checked_broadcast(index, 10_000), "rarest")
            .select(*urls.columns, F.explode("rules").alias("rule")).where(F.size(F.array_except("rule.all", "tokens")) == 0))


def _sure(rules: DataFrame, good: DataFrame, least_confidence: float) -> DataFrame:
    """Those of ``rules (all, freq, rarest)`` that stay sure enough when the pages
    ``good (tokens)`` count against them, with ``good`` and ``confidence``."""
    held = _matches(good, rules).groupBy(F.col("rule.all").alias("all")).agg(F.count("*").alias("good"))
    return staged(rules.join(held, "all", "left").fillna(0, "good").withColumn("confidence", F.col("freq") / (F.col("freq") + F.col("good")))
                  .where(F.col("confidence") >= least_confidence), "url-rules")


def mine_rules(labelled: DataFrame, least_pages: int = LEAST_PAGES, least_confidence: float = LEAST_CONFIDENCE,
               least_share: float = LEAST_SHARE) -> DataFrame:
    """Token combinations that mean a bad page, from ``labelled (url, bad)``:
    ``tokens, confidence, pages`` (that have them, good or bad) and ``rarest``, the
    token to find a rule by. Only bad pages are mined, and combinations must have a
    share of them, so their number doesn't grow with the corpus. Rows without URL or
    label are ignored, repeated rows count each; too few bad pages give no rules."""
    pages = staged(labelled.where("url is not null and bad is not null").select(url_tokens(F.col("url")).alias("tokens"), F.col("bad").cast("boolean").alias("bad")), "url-tokens")
    bad = pages.where("bad").select("tokens")
    total = bad.count()
    least = max(least_pages, math.ceil(least_share * total))
    if total < least:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, pages long, rarest string")
    model = FPGrowth(itemsCol="tokens", minSupport=(least - 0.5) / total).fit(bad)
    shared = staged(model.freqItemsets.select(F.array_sort("items").alias("all"), "freq"), "shared-tokens")
    single = shared.where("size(all) = 1").select(F.col("all")[0].alias("token"), F.col("freq").alias("of_token"))
    rarest = (shared.select("all", F.explode("all").alias("token")).join(single, "token")
              .groupBy("all").agg(F.min(F.struct("of_token", "token"))["token"].alias("rarest")))
    # What has too many of some good pages has too many of all. As many good pages
    # as there are bad ones rule most combinations out; the rest meet every page.
    good = pages.where("not bad").select("tokens")
    some = good.where(in_sample("tokens", total / max(1, good.count())))
    likely = _sure(staged(shared.join(rarest, "all"), "url-combinations"), some, least_confidence).drop("good", "confidence")
    rules = _sure(likely, good, least_confidence).select(F.col("all").alias("tokens"), "confidence", (F.col("freq") + F.col("good")).alias("pages"), "rarest")
    # A rule with a subset of the tokens and no less confidence covers all its pages.
    subsets = rules.select("tokens", "confidence", F.explode("tokens").alias("without")).withColumn("shorter", F.array_remove("tokens", F.col("without")))
    needless = subsets.join(rules.select(F.col("tokens").alias("shorter"), F.col("confidence").alias("as_sure")), "shorter").where("as_sure >= confidence")
    return rules.join(needless.select("tokens").distinct(), "tokens", "left_anti")


def broken_text(html):
    """Whether the visible text of an HTML column has runs of three symbols, as
    spam and badly converted pages do; null for a null."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)", "")
    return shown.rlike(r"(?:^|>)[^<>]*[#*$%|]{3}")


def judge_urls(pages: DataFrame, mined: DataFrame, curated: list[tuple[str, str, str]] = CURATED, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every row of ``pages``: ``id_col``, ``host``, ``path``,
    ``rule`` (the longest curated rule that fits, else null), ``verdict``
    (``allow`` or ``block``) and ``reason``, the tokens of the surest mined rule
    that blocks a URL without curated rule; of equally sure ones, the last in
    order. Repeated rows each get a verdict, an empty table gives none. A null or malformed URL has no host
    or tokens and is allowed."""
    url = F.col(url_col)
    host, path = url_parts(url)
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), url_tokens(url).alias("tokens"))
    rule = verdict = F.lit(None).cast("string")
    for kind, name, start in sorted(curated, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, F.lit(name + start)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("curated"))
    # URLs with the same tokens share one search.
    kinds = rows.where("rule is null").select("tokens").distinct()
    hits = (_matches(kinds, mined.select("rarest", "confidence", F.col("tokens").alias("all"))).groupBy("tokens")
            .agg(F.max(F.struct("rule.confidence", "rule.all"))["all"].alias("reason")))
    reason = F.when(F.col("rule").isNull(), F.col("reason"))
    return rows.join(hits, "tokens", "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("curated", F.when(reason.isNotNull(), "block").otherwise("allow")).alias("verdict"), reason.alias("reason"))


def page_verdicts(spark, base_dir: str) -> DataFrame:
    """A verdict on every URL of ``pages``. Rules are mined from the pages
    themselves: those with broken text are bad."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages, mine_rules(pages.select("url", broken_text(F.col("html")).alias("bad"))))
