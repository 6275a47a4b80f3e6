"""Boilerplate lines: those that a large share of one site's pages repeat.

Only line hashes are counted. Lines over the ratio are few by definition (a
page's mean number of lines divided by the ratio bounds them for each site), so
they travel to the pages as one short list per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

#: Standard errors by which a line's share has to exceed the ratio: a few pages alone prove little.
ERRORS = 1.96
#: A page that shares more than this part of its text with its site is a copy of other pages, not a page with a menu.
COPIED = 0.9


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: str) -> Column:
    return F.split(F.col(f"`{text}`"), "\n", -1)


def lowest_share(count: Column, pages: Column, errors: float = ERRORS) -> Column:
    """The lower end of the Wilson interval around ``count / pages``."""
    square = errors * errors
    middle = count + square / 2
    return (middle - errors * F.sqrt(count * (pages - count) / pages + square / 4)) / (pages + square)


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str = "text", ratio: float = 0.05) -> DataFrame:
    """``site`` and ``line`` (a hash) of lines on more than ``ratio`` of the site's pages.

    One rule holds for sites of any size: several pages have the line, and their
    share is above the ratio even at the lower end of its confidence interval. A
    line counts once for each row that holds it, without white space around it.
    Blank lines, null texts and rows without a site give no lines; a null text
    still counts as one of its site's pages.
    """
    pages = pages.select(F.col(f"`{site_col}`").cast("string").alias("site"), F.col(f"`{text_col}`").alias("text"))
    pages = pages.where("site IS NOT NULL")
    lines = F.transform(F.filter(_lines("text"), lambda line: F.trim(line) != ""), _key)
    on = (pages.select("site", F.explode(F.array_distinct(lines)).alias("line"))
          .groupBy("site", "line").agg(F.count("*").alias("count")).where("count > 1"))
    total = pages.groupBy("site").agg(F.count("*").alias("pages"))
    return on.join(total, "site").where(lowest_share(F.col("count"), F.col("pages")) > ratio).select("site", "line")


def _size(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + F.length(F.trim(line)))


def _with_lists(pages: DataFrame, site_col: str, lines: DataFrame, drop: str) -> DataFrame:
    """``pages`` with the list of their site's ``lines`` in column ``drop``; NULL if it has none."""
    spark, site = pages.sparkSession, f"{drop}_site"
    path = fresh_dir(spark, "site-lines")
    lines.groupBy("site").agg(F.collect_list("line").alias("lines")).write.parquet(path)
    # Read back, the lists have a known size: Spark broadcasts them only if they are small.
    lists = spark.read.schema("site string, lines array<bigint>").parquet(path).toDF(site, drop)
    return pages.join(lists, F.col(f"`{site_col}`").cast("string") == F.col(site), "left").drop(site)


def drop_site_lines(pages: DataFrame, site_col: str, text_col: str = "text", ratio: float = 0.05,
                    dropped_col: str = "dropped_lines") -> DataFrame:
    """``pages`` without their sites' boilerplate lines, and how many lines each row lost.

    Every row stays, in all its columns; a text of boilerplate alone becomes
    empty and a null text stays null. Lines are counted twice: pages that share
    more than ``COPIED`` of their text with their site are copies, and don't
    count the second time, so that no text is lost because it was copied often.
    If all pages of a site are copies, they stay as they are. ``dropped_col``
    replaces a column of that name.
    """
    drop = "boilerplate" + "_" * max(map(len, pages.columns))
    kept = F.filter(_lines(text_col), lambda line: ~F.array_contains(F.col(drop), _key(line)))
    narrow = pages.select(F.col(f"`{site_col}`"), F.col(f"`{text_col}`"))
    shared = _with_lists(narrow, site_col, boilerplate_lines(pages, site_col, text_col, ratio), drop)
    single = shared.where(F.coalesce(_size(kept) >= (1 - COPIED) * _size(_lines(text_col)), F.lit(True)))
    joined = _with_lists(pages, site_col, boilerplate_lines(single, site_col, text_col, ratio), drop)
    whole = F.col(drop).isNull() | F.col(f"`{text_col}`").isNull()
    return joined.withColumns({
        dropped_col: F.when(whole, 0).otherwise(F.size(_lines(text_col)) - F.size(kept)),
        text_col: F.when(whole, F.col(f"`{text_col}`")).otherwise(F.array_join(kept, "\n"))}).drop(drop)


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many it lost."""
    docs = read_table(spark, data_dir, "documents")
    return drop_site_lines(docs, "source").withColumn("n_chars", F.length("text"))
