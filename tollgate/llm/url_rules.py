"""Block and allow rules on URLs, carried over to aliases.

A page can be known by several URLs: it redirects to another or names it as its
canonical one. URLs tied by such links are one group. Where no rule fits a URL
itself, a rule that fits another URL of its group decides; an allow goes before a
block.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.stored import stored

#: (verdict, host, path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

#: In an attribute, a name without semicolon is none before a letter, a digit or "=".
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=]))))")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _place(url: Column) -> Column:
    """A URL without scheme and fragment; null for what is none."""
    place = F.concat(host_of(url), path_of(url), F.regexp_extract(url, _PARTS, 3))
    return F.when(F.contains(url, F.lit("://")), place)


def _absolute(link: Column, url: Column) -> Column:
    """``link`` as found on the page at ``url``."""
    start = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1)
    return (
        F.when(F.contains(link, F.lit("://")), link)
        .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
        .when(F.startswith(link, F.lit("/")), F.concat(start, link))
        .otherwise(F.concat(start, F.when(folder == "", "/").otherwise(folder), link))
    )


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits: its host is the URL's or a
    parent of it, and the URL's path begins with its path. Null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, under in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == of) | F.endswith(host, F.lit(f".{of}"))) & F.startswith(path, F.lit(under))
        found = F.when(fits, F.struct(F.lit(of + under).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def without_references(value: str) -> str:
    """An attribute's value with its character references decoded, as browsers do:
    ``&amp;`` is ``&``, but ``?a&copy=1`` stays."""
    return _REFERENCE.sub(lambda m: html5.get(m[1], m[0]) if m[1] else html.unescape(m[0]), value)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = pa.array([without_references(x) for x in batch["link"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch["url"], links], names=["url", "link"])


def alias_links(pages: DataFrame) -> DataFrame:
    """(place, other): canonical links and redirects that pages declare."""
    found = F.array(*(F.nullif(F.regexp_extract("html", p, 1), F.lit("")) for p in (_CANONICAL, _REFRESH)))
    links = pages.where("html is not null and url is not null").select("url", F.explode(found).alias("link")).where("link is not null")
    links = links.mapInArrow(_decoded, "url string, link string")
    links = links.select(_place(F.col("url")).alias("place"), _place(_absolute(F.col("link"), F.col("url"))).alias("other"))
    return links.where("place is not null and other is not null and place <> other").distinct()


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id,
    url, html). Without a rule in its group a page is allowed; a null url has an
    empty host and path."""
    links = stored(alias_links(pages), "aliases")
    groups = connected_components(links, "place", "other")
    # Hosts end at the first slash or question mark of a place.
    host, path = F.regexp_extract("id", r"(?s)^([^/?]*)([^?]*)", 1), F.regexp_extract("id", r"(?s)^([^/?]*)([^?]*)", 2)
    ruled = groups.withColumn("verdict", longest_rule(host, path, rules)["verdict"])
    verdicts = ruled.where("verdict is not null").groupBy("component").agg(F.min("verdict").alias("by_alias"))
    aliases = stored(groups.join(verdicts, "component").select(F.col("id").alias("place"), "by_alias"), "alias-verdicts")

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), _place(url).alias("place"))
    judged = judged.withColumn("own", longest_rule(F.col("host"), F.col("path"), rules)).join(aliases, "place", "left")
    return judged.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules block."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
