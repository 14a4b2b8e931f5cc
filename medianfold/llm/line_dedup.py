"""Boilerplate lines by how common they are on their own site.

For each site, the pages that hold a line are divided by all its pages; lines above a ratio are
boilerplate and leave every page of that site. A line that repeats inside one page counts once, and
a line common on one site stays on others. On a site of fewer than `MIN_PAGES` pages a line must be on all of
them, three at least: two pages that agree don't tell a menu from a copy.

Copies of a page count as one page, or the lines of a much-copied text would pass for boilerplate and
leave every copy. Equal texts are copies. So are pages of which common lines make up nearly all and
that agree in a line drawn by length: near copies mostly do, pages with a text of their own never count
as copies.

A site has at most (lines per page / ratio) boilerplate lines, so its list is short however many
pages it has. A null site is a site of its own. Null texts stay null and count as one page. Blank lines
are never boilerplate and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medianfold.llm.text import materialised

RATIO = 0.1
MIN_PAGES = 4
#: The fewest pages whose common lines are boilerplate if no page is without them.
ALL_OF = 3
#: The share of its characters that a page must have to itself so that it is no near copy.
OWN = 0.2


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _lines(text_col: str) -> Column:
    return F.split(F.col(text_col), "\n")


def _filled(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _site(site_col: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(site_col).cast("string")), F.lit(""))


def _drawn(lines: Column) -> Column:
    """One of the lines, each with a chance that grows with its length. Pages draw alike, so two agree
    as often as their lines do."""
    def turn(line: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(line["key"]), 11) + 1) / float(1 << 53)
        return F.struct((-F.log(even) / line["size"]).alias("turn"), line["key"].alias("key"))

    return F.array_min(F.transform(lines, turn))["key"]


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str = "text", ratio: float = RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site with any: `site`, and `lines`, the hashes of the lines that more than `ratio` of its
    pages hold, `min_pages` at least, or all pages of a smaller site. Copies of a page count once."""
    def often(held: Column, pages: Column) -> Column:
        return (held >= min_pages) & (held > ratio * pages) | (held >= ALL_OF) & (held >= pages)

    lines = F.array_distinct(F.transform(F.filter(_lines(text_col), _filled), lambda line: F.struct(
        _key(line).alias("key"), F.char_length(F.btrim(line, F.lit(" \t\r"))).alias("size"))))
    read = pages.select(_site(site_col).alias("site"), F.xxhash64(text_col).alias("page"), lines.alias("lines"))
    drawn = read.withColumn("drawn", _drawn(F.col("lines")))

    # Pages that draw different lines are no copies, so these are the fewest pages that a site can have.
    fewest = drawn.select("site", "drawn").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    holding = (read.select("site", F.explode("lines.key").alias("line")).groupBy("site", "line")
               .agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min(min_pages, ALL_OF)))
    likely = materialised(holding.join(fewest, "site").where(often(F.col("held"), F.col("pages")))
                          .groupBy("site").agg(F.collect_set("line").alias("likely")))

    def size(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("bigint"), lambda total, line: total + line["size"])

    shared = F.filter("lines", lambda line: F.array_contains(F.col("likely"), line["key"]))
    own = size(F.col("lines")) - size(F.col("shared")) >= OWN * size(F.col("lines"))
    counted = (drawn.join(likely, "site").withColumn("shared", shared)
               .select("site", F.struct(own.alias("own"), F.when(own, F.col("page")).otherwise(F.col("drawn")).alias("id"))
                       .alias("page"), F.col("shared.key").alias("shared")))
    # Written first: counting in the same step as the join would keep a site's pages in one task.
    counted = materialised(counted)
    # The null line stands for the page itself, so that one pass counts both.
    held = (counted.select("site", "page", F.explode(F.concat("shared", F.array(F.lit(None).cast("bigint")))).alias("line"))
            .distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("held")))
    held = materialised(held)
    total = held.where(F.col("line").isNull()).select("site", F.col("held").alias("pages"))
    common = held.where(F.col("line").isNotNull()).join(total, "site").where(often(F.col("held"), F.col("pages")))
    return common.groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, site_col: str, text_col: str = "text", ratio: float = RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages with their columns, `text_col` without its site's boilerplate lines."""
    # Written first: a join of two plain tables can split a site that holds very many pages.
    common = materialised(boilerplate_lines(pages, site_col, text_col, ratio, min_pages).select(
        F.col("site").alias("_site"), F.col("lines").alias("_common")))
    kept = F.filter(_lines(text_col), lambda line: ~_filled(line) | ~F.array_contains(F.col("_common"), _key(line)))
    cleaned = F.when(F.col("_common").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return (pages.withColumn("_site", _site(site_col)).join(common, "_site", "left")
            .withColumn(text_col, cleaned).select(*pages.columns))


def page_lines(html: Column) -> Column:
    """The visible text of a web page, one trimmed line per block of it that has any."""
    # Every pattern begins with a plain "<", so that the search skips all other characters quickly.
    body = F.regexp_replace(html, r"(?is)<(?:(script|style|head)\b.*?</\1\s*>|!--.*?-->)", " ")
    broken = F.regexp_replace(body, r"(?i)<(?:br|hr|/?(?:p|div|li|ul|ol|nav|h[1-6]|tr|table|article|section|header"
                                    r"|footer|main|aside|blockquote|pre|body|html))\b[^>]*>", "\n")
    plain = F.regexp_replace(broken, "<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(plain, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\x0b")))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def host_of(url: Column) -> Column:
    """The host in lower case without user or port; null for null, '' where there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
