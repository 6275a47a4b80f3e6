"""Job board crawl: search URLs, listing chains, job cards, descriptions and
the exported job records.

Input is a stored crawl (``job_pages``: url, fetch time, status, html) and a
table of searches (position, location). A search's first listing page is
stored under its URL; further pages are reached through each page's
``a[aria-label="Next"]`` link. Cards are ``a`` elements with class token
``tapItem``; each links to a detail page holding the description.

Every page is parsed exactly once per job (``parsed_pages``), and the parsed
rows are checkpointed, so cards, descriptions and links are all read from
one materialised table of small text columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.markup import Field, Select
from ledgerlight.functions.text import flatten_lines, strip_space
from ledgerlight.operators.extract import extract, latest_per_key
from ledgerlight.operators.links import follow_chains
from ledgerlight.session import ensure_checkpoint_dir, fresh_dir
from ledgerlight.sources.csv import read_csv, write_csv
from ledgerlight.sources.tables import read_table

ORIGIN = "https://jobs.example.net"
# Query string of a first listing page, after the position and location.
SEARCH_SUFFIX = "&jt=fulltime&fromage=14&sort=date"

CARD = Select(tag="a", class_token="tapItem")
CARD_FIELDS = {
    "JobTitle": Field(Select(tag="span", has=("title",))),
    "Company": Field(Select(tag="span", class_token="companyName")),
    "Location": Field(Select(tag="div", class_token="companyLocation")),
    "Salary": Field(Select(tag="div", class_exact="metadata salary-snippet-container")),
    "Summary": Field(Select(tag="div", class_token="job-snippet")),
    "PostDate": Field(Select(tag="span", class_token="date")),
    "href": Field(None, attr="href"),
}
PAGE_FIELDS = {
    "next_href": Field(Select(tag="a", has=("href",), equals=(("aria-label", "Next"),)),
                       attr="href"),
    "description": Field(Select(tag="div", class_token="jobsearch-jobDescriptionText")),
}
RECORD_FIELDS = ("JobTitle", "Company", "Location", "Salary", "Summary", "Description",
                 "PostDate", "ExtractDate", "JobUrl")
RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RECORD_FIELDS])


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_searches")


def crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_pages")


def parsed_pages(pages: DataFrame, page_fields: Sequence[str] = tuple(PAGE_FIELDS),
                 card_fields: Sequence[str] | None = tuple(CARD_FIELDS)) -> DataFrame:
    """Parse every stored page once; keep the version of each url with the
    latest fetch (then highest page id). Returns page rows (``item = 0``) and
    card rows (``item >= 1``), checkpointed. Only the named fields are read;
    without card fields (None) there are no card rows."""
    ensure_checkpoint_dir(pages.sparkSession)
    rows = extract(pages, "html", ["page_id", "url", "fetched_at", "status"],
                   {name: PAGE_FIELDS[name] for name in page_fields},
                   None if card_fields is None else CARD,
                   {name: CARD_FIELDS[name] for name in card_fields or ()})
    current = latest_per_key(pages.select("url", "fetched_at", "page_id"),
                             "url", "fetched_at", "page_id")
    kept = (rows.dropDuplicates(["page_id", "item"])
            .join(current.select("page_id"), "page_id", "left_semi"))
    return kept.checkpoint()


def _text(name: str):
    return F.coalesce(strip_space(name), F.lit(""))


def next_links(parsed: DataFrame, origin: str = ORIGIN) -> DataFrame:
    return (parsed.filter((F.col("item") == 0) & F.col("next_href").isNotNull())
            .select("url", F.concat(F.lit(origin), F.col("next_href")).alias("next_url")))


def descriptions(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("item") == 0)
            .select("url", F.coalesce(flatten_lines("description"), F.lit("")).alias("Description")))


def cards(parsed: DataFrame, origin: str = ORIGIN) -> DataFrame:
    c = parsed.filter(F.col("item") > 0)
    return c.select(
        "url", F.col("item").alias("card_no"), "fetched_at",
        _text("JobTitle").alias("JobTitle"), _text("Company").alias("Company"),
        _text("Location").alias("Location"), _text("Salary").alias("Salary"),
        F.coalesce(flatten_lines("Summary"), F.lit("")).alias("Summary"),
        _text("PostDate").alias("PostDate"),
        F.when(F.col("href").isNotNull(), F.concat(F.lit(origin), F.col("href")))
        .otherwise(F.lit("")).alias("JobUrl"))


def with_descriptions(found_cards: DataFrame, parsed: DataFrame) -> DataFrame:
    """Cards with the description of the page their link points to.

    Only pages that have a description and cards that have a link take part in
    the join; every card keeps its row, with ``''`` when nothing matches.
    """
    found = (descriptions(parsed).filter(F.col("Description") != "")
             .withColumnRenamed("url", "JobUrl"))
    linked = found_cards.filter(F.col("JobUrl") != "").join(found, "JobUrl", "left")
    bare = found_cards.filter(F.col("JobUrl") == "").withColumn("Description", F.lit(""))
    return linked.withColumn("Description", F.coalesce("Description", F.lit(""))).unionByName(bare)


def with_search_urls(s: DataFrame, origin: str = ORIGIN, encode: bool = False) -> DataFrame:
    """Each search's first listing-page URL. Position and location go in as
    stored, or URL-encoded with ``encode``."""
    part = (lambda c: F.url_encode(F.col(c))) if encode else F.col
    return s.withColumn("url", F.concat(F.lit(origin), F.lit("/jobs?q="), part("position"),
                                        F.lit("&l="), part("location"), F.lit(SEARCH_SUFFIX)))


def chains(s: DataFrame, parsed: DataFrame, origin: str = ORIGIN,
           max_pages: int | None = None) -> DataFrame:
    """(search_id, page_no, url): each search's chain of stored listing pages,
    at most ``max_pages`` long when given.

    Chains depend only on the first URL, so each distinct first URL is walked
    once and shared by every search that starts there.
    """
    first = with_search_urls(s, origin).select("search_id", F.col("url").alias("start_url"))
    stored = parsed.filter(F.col("item") == 0).select("url")
    walked = follow_chains(first.select("start_url"), next_links(parsed, origin), stored,
                           max_pages=max_pages)
    return first.join(walked, "start_url").select("search_id", "page_no", "url")


def listings(s: DataFrame, parsed: DataFrame, origin: str = ORIGIN,
             max_pages: int | None = None) -> DataFrame:
    """One record per (search, page, card) with the nine exported fields."""
    c = with_descriptions(cards(parsed, origin), parsed)
    return _records(chains(s, parsed, origin, max_pages).join(c, "url"))


def _records(described: DataFrame) -> DataFrame:
    return described.select("search_id", "page_no", "card_no", "JobTitle", "Company", "Location",
                    "Salary", "Summary", "Description", "PostDate",
                    F.date_format("fetched_at", "yyyy-MM-dd").alias("ExtractDate"), "JobUrl")


# --- jobs ------------------------------------------------------------------

def search_urls(spark: SparkSession, data_dir: str, origin: str = ORIGIN,
                encode: bool = False) -> DataFrame:
    """The first listing-page URL of each search, built without encoding
    unless ``encode`` is set."""
    return with_search_urls(searches(spark, data_dir), origin, encode).select(
        "search_id", "position", "location", "url")


def listing_next_links(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    """For each stored page with a Next link, the absolute URL it leads to."""
    return next_links(parsed_pages(crawl(spark, data_dir), ["next_href"], None), origin)


def follow_next_links(spark: SparkSession, data_dir: str, origin: str = ORIGIN,
                      max_pages: int | None = None) -> DataFrame:
    """For each search, its chain of stored listing pages."""
    parsed = parsed_pages(crawl(spark, data_dir), ["next_href"], None)
    return chains(searches(spark, data_dir), parsed, origin, max_pages)


def job_cards(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    """One record per card on each stored page."""
    return cards(parsed_pages(crawl(spark, data_dir), []), origin).drop("fetched_at")


def job_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened description text of each stored page ('' without one)."""
    return descriptions(parsed_pages(crawl(spark, data_dir), ["description"], None))


def job_cards_with_descriptions(spark: SparkSession, data_dir: str,
                                origin: str = ORIGIN) -> DataFrame:
    """Each card with the description of the page it links to."""
    parsed = parsed_pages(crawl(spark, data_dir), ["description"])
    j = with_descriptions(cards(parsed, origin), parsed)
    return j.select("url", "card_no", "JobTitle", "Company", "Location", "Salary", "Summary",
                    "Description", "PostDate", "JobUrl")


def job_listings(spark: SparkSession, data_dir: str, origin: str = ORIGIN,
                 max_pages: int | None = None) -> DataFrame:
    """Nine-field records for every card reachable from each search (within
    ``max_pages`` listing pages per search when given)."""
    return listings(searches(spark, data_dir), parsed_pages(crawl(spark, data_dir)), origin,
                    max_pages)


def job_listings_dedup(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    """Job records with each job URL kept once, at its earliest (search,
    page, card); records without a link cannot be matched and are all kept.

    The earliest position per URL is a partial ``min`` aggregate, so a URL
    listed by very many searches never gathers its records in one task.
    """
    records = job_listings(spark, data_dir, origin)
    position = F.struct("search_id", "page_no", "card_no")
    linked = F.col("JobUrl") != ""
    first = (records.filter(linked).groupBy("JobUrl").agg(F.min(position).alias("_first"))
             .select("_first.*"))
    kept = records.filter(linked).join(first, ["search_id", "page_no", "card_no"], "left_semi")
    return kept.unionByName(records.filter(~linked))


def job_search_export(spark: SparkSession, data_dir: str, path: str | None = None,
                      origin: str = ORIGIN) -> DataFrame:
    """The whole search run, written as a CSV of job records and read back."""
    out = path or fresh_dir(spark, "job-search")
    records = job_listings(spark, data_dir, origin).select(*RECORD_FIELDS)
    write_csv(records, out)
    return read_csv(spark, out, RECORD_SCHEMA, empty_as_null=False)


def _cards_per_page(s: DataFrame, parsed: DataFrame, origin: str) -> DataFrame:
    per_url = (parsed.filter(F.col("item") > 0).groupBy("url")
               .agg(F.count(F.lit(1)).alias("cards")))
    return chains(s, parsed, origin).join(per_url, "url", "left").fillna(0, ["cards"])


def job_record_count(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    """Number of job records each search yields (0 when its first page is not stored)."""
    s = searches(spark, data_dir)
    per_page = _cards_per_page(s, parsed_pages(crawl(spark, data_dir), ["next_href"], []), origin)
    per_search = per_page.groupBy("search_id").agg(F.sum("cards").cast("long").alias("records"))
    return (s.select("search_id").join(per_search, "search_id", "left")
            .select("search_id", F.coalesce("records", F.lit(0).cast("long")).alias("records")))


def job_record_at(spark: SparkSession, data_dir: str, i: int = 116,
                  origin: str = ORIGIN) -> DataFrame:
    """Each search's record at zero-based position ``i`` (by page, then card).

    The position is located from card counts per page, so no search's records
    are ever numbered inside one task, and only the cards found there get their
    descriptions.
    """
    s = searches(spark, data_dir)
    parsed = parsed_pages(crawl(spark, data_dir))
    per_page = _cards_per_page(s, parsed, origin)
    before = (Window.partitionBy("search_id").orderBy("page_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    located = (per_page.withColumn("offset", F.coalesce(F.sum("cards").over(before), F.lit(0)))
               .filter((F.col("offset") <= i) & (F.lit(i) < F.col("offset") + F.col("cards")))
               .select("search_id", "page_no", "url", (F.lit(i) - F.col("offset") + 1).cast("int")
                       .alias("card_no")))
    found = located.join(cards(parsed, origin), ["url", "card_no"])
    return _records(with_descriptions(found, parsed))


def crawl_todo(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    """The pages that the searches lead to and the crawl hasn't stored, with how many searches need each.

    ``kind`` is ``search`` for a search's first page, ``next`` for a further
    listing page and ``job`` for a posting; a page of several kinds has the first.
    """
    s, pages = searches(spark, data_dir), crawl(spark, data_dir)
    parsed = parsed_pages(pages, ["next_href"], ["href"])
    chain = chains(s, parsed, origin).select("search_id", "url")
    links = parsed.filter((F.col("item") > 0) & F.col("href").isNotNull()).select("url", F.concat(F.lit(origin), "href").alias("needed"))
    needed = (with_search_urls(s, origin).select("search_id", F.col("url").alias("needed"), F.lit(0).alias("rank"))
              .unionByName(chain.join(next_links(parsed, origin).withColumnRenamed("next_url", "needed"), "url")
                           .select("search_id", "needed", F.lit(1).alias("rank")))
              .unionByName(chain.join(links, "url").select("search_id", "needed", F.lit(2).alias("rank"))))
    missing = needed.join(pages.select(F.col("url").alias("needed")), "needed", "left_anti")
    return (missing.groupBy("needed", "search_id").agg(F.min("rank").alias("rank"))
            .groupBy(F.col("needed").alias("url")).agg(
                F.element_at(F.array(*map(F.lit, ("search", "next", "job"))), F.min("rank") + 1).alias("kind"),
                F.count(F.lit(1)).alias("searches")))


# --- the same results in SQL -----------------------------------------------
SEARCH_URLS_SQL = ("SELECT search_id, position, location, '" + ORIGIN + "/jobs?q=' || position "
                   "|| '&l=' || location || '" + SEARCH_SUFFIX + "' AS url FROM job_searches")
