"""URL filters whose block decisions reach every alias of a page.

Each url gets its host and path, then the longest rule that fits. Redirects, refreshes and canonical
links join urls that name one page; so does a shared plain form (no scheme, fragment, tracking
parameters or trailing slash). The connected components of these links carry a block to the aliases
that no rule judges, unless a rule allows some url of the component: an explicit allow comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import ascii_lower, connected_components, stored

#: Rules as (host, path prefix, verdict); a host's rule holds for its subdomains too.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Tags whose target names the same page: canonical links and refreshes.
ALIAS_TAG = r"(?is)<(?:link\b[^>]*\brel=[\"']?canonical\b|meta\b[^>]*\bhttp-equiv=[\"']?refresh\b)[^>]*>"
ALIAS_URL = r"(?i)(?<![\w-])(?:href|url)\s*=\s*[\"']?\s*([^\"'\s>]+)"
#: The tag whose target stands in for the page's url where others are relative.
BASE_TAG = r"(?is)<base\b[^>]*>"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
#: Query parameters that don't change the page.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_form(url: Column) -> Column:
    """The url without scheme, fragment, tracking parameters and trailing slash, the host lower-cased."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), r"/+\z", ""), F.regexp_replace(query, r"[?&]+\z", ""))


def resolved(base: Column, target: Column) -> Column:
    """The absolute url of a target named at base; null for targets such as mailto: that name no page."""
    site, path = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1), path_of(base)
    folder = F.concat(F.lit("/"), F.regexp_replace(path, r"^/|[^/]*\z", ""))
    joined = (F.when(target.startswith("/"), F.concat(site, target)).when(target.startswith("?"), F.concat(site, path, target))
              .otherwise(F.concat(site, folder, target)))
    step = lambda kept, part: (F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1))))
                               .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))
    plain_path = F.array_join(F.aggregate(F.split(path_of(joined), "/"), F.array().cast("array<string>"), step), "/")
    return (F.when(target.rlike(SCHEME + "//"), target).when(target.rlike(SCHEME), F.lit(None))
            .when((target == "") | target.startswith("#"), base)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
            .otherwise(F.concat(site, plain_path, F.regexp_extract(joined, r"(?s)^[^?#]*(.*)\z", 1))))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The fitting rule as struct(rule, verdict), null when none fits; longer hosts and paths come first."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        ours = (host == name) | host.endswith("." + name)
        fits = F.when(ours & path.startswith(prefix), F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, rules=RULES, links: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of pages (page_id, url, html).

    links: further alias edges (url, target), such as a crawler's redirect log. Targets may be relative. A null url, or one
    without ``://``, has an empty host and path, fits no rule and has no alias: it is allowed.
    Repeated rows stay; other columns are ignored.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("hit", longest_rule(F.col("host"), F.col("path"), rules))
    named = pages.where(url.contains("://")).select("url", "html")
    targets = F.transform(F.regexp_extract_all("html", F.lit(ALIAS_TAG), F.lit(0)), lambda tag: F.regexp_extract(tag, ALIAS_URL, 1))
    marked = F.lower("html").contains("canonical") | F.lower("html").contains("http-equiv")
    base = F.regexp_extract(F.regexp_extract("html", BASE_TAG, 0), ALIAS_URL, 1)
    edges = named.where(marked).select("url", base.alias("base"), F.explode(targets).alias("target")).where("target <> ''")
    edges = edges.select("url", resolved(F.coalesce(resolved(url, F.col("base")), url), F.col("target")).alias("target"))
    if links is not None:
        edges = edges.union(links.select("url", resolved(url, F.col("target"))))
    pairs = edges.select(plain_form(url).alias("a"), plain_form(F.col("target")).alias("b")).where("a <> b")
    linked = connected_components(pairs).withColumnsRenamed({"node": "form", "component": "page"})

    forms = judged.where(url.contains("://")).select(plain_form(url).alias("form"), F.col("hit.verdict").alias("said"))
    # One row for each plain form and rule verdict before any join, so no form is hot.
    said = stored(forms.groupBy("form").agg(F.max(F.col("said") == "allow").alias("allowed"), F.max(F.col("said") == "block").alias("blocked"))
                  .where("allowed or blocked").join(linked, "form", "left").withColumn("page", F.coalesce("page", "form")), "url-verdicts")
    pages_said = said.groupBy("page").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    blocked = pages_said.where("blocked and not coalesce(allowed, false)").select("page")
    reached = blocked.join(linked, "page", "left").select(F.coalesce("form", "page").alias("form"), F.lit("block").alias("alias_verdict")).distinct()
    return (judged.withColumn("form", plain_form(url)).join(reached, "form", "left")
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce(F.col("hit.verdict"), F.col("alias_verdict"), F.lit("allow")).alias("verdict")))
