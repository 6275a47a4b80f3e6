"""What the job postings found for each searched position pay and ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.text import strip_space
from ledgerlight.operators.medians import group_medians
from ledgerlight.plans.jobs import job_listings, searches

_AMOUNT = r"\$\s*([0-9][0-9,]*(?:\.[0-9]+)?)"
#: One amount or two, by the hour or by the year.
PAY = rf"(?iU)^\s*{_AMOUNT}(?:\s*-\s*{_AMOUNT})?\s*(an\s+hour|a\s+year)\s*$"


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).select("search_id", strip_space("position").alias("position"))


def read_pay(salary: Column) -> Column:
    """``low``, ``high`` and ``period`` (``hour`` or ``year``) of a pay text; NULL if it can't be read."""
    def amount(group: int) -> Column:
        return F.regexp_replace(F.regexp_extract(salary, PAY, group), ",", "").try_cast("double")
    one, two = amount(1), F.coalesce(amount(2), amount(1))
    return F.when(salary.rlike(PAY), F.struct(F.least(one, two).alias("low"), F.greatest(one, two).alias("high"),
                                              F.lower(F.right(F.regexp_extract(salary, PAY, 3), F.lit(4))).alias("period")))


def job_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched position and pay period, its postings and the medians of their lowest and highest pay.

    A posting counts once however many of the position's searches and pages
    list it; cards without a link can't be told apart and all count.
    """
    records = job_listings(spark, data_dir).select("search_id", "page_no", "card_no", "Salary", "JobUrl")
    records = records.join(_positions(spark, data_dir), "search_id")
    first = (records.where("JobUrl <> ''").groupBy("position", "JobUrl")
             .agg(F.min_by("Salary", F.struct("search_id", "page_no", "card_no")).alias("Salary")))
    postings = first.select("position", "Salary").unionByName(records.where("JobUrl = ''").select("position", "Salary"))
    paid = postings.withColumn("pay", read_pay(F.col("Salary"))).select(
        "position", F.coalesce("pay.period", F.lit("none")).alias("period"), "pay.low", "pay.high")
    return group_medians(paid, ["position", "period"], {"low": "median_low", "high": "median_high"}, "postings")


def job_term_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched position and word, the share of its postings whose description has it, and of all postings.

    Each description is read once, however many searches reach it.
    """
    found = job_listings(spark, data_dir).where("JobUrl <> '' AND Description <> ''").select("search_id", "JobUrl", "Description")
    found = found.checkpoint()
    terms = (found.groupBy("JobUrl").agg(F.min("Description").alias("Description"))
             .select("JobUrl", F.explode(F.array_distinct(F.transform(
                 F.regexp_extract_all("Description", F.lit(r"\p{L}+"), F.lit(0)), F.lower))).alias("term")))
    asked = found.join(_positions(spark, data_dir), "search_id").select("position", "JobUrl").distinct()
    size = asked.groupBy("position").agg(F.count(F.lit(1)).alias("size"))
    overall = terms.groupBy("term").agg((F.count(F.lit(1)) / found.agg(F.countDistinct("JobUrl")).scalar()).alias("overall_share"))
    return (asked.join(terms, "JobUrl").groupBy("position", "term").agg(F.count(F.lit(1)).alias("postings"))
            .join(size, "position").join(overall, "term")
            .select("position", "term", "postings", (F.col("postings") / F.col("size")).alias("share"), "overall_share"))
