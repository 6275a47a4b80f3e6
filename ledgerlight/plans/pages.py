"""Headings of stored web pages: the title and first top-level heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions.markup import Field, Select
from ledgerlight.functions.text import strip_space
from ledgerlight.operators.extract import extract
from ledgerlight.sources.tables import read_table


def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the stripped text of its first ``title`` and first ``h1``."""
    pages = read_table(spark, data_dir, "pages")
    found = extract(pages, "html", ["page_id", "url"],
                    {"title": Field(Select(tag="title")), "h1": Field(Select(tag="h1"))})
    return found.select("page_id", "url", strip_space("title").alias("title"),
                        strip_space("h1").alias("h1"))


