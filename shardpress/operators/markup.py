"""Text and facts from the wiki markup of pages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardpress.functions import markup
from shardpress.session import ship_package

FACTS = "array<struct<box_no int, box_type string, field string, value string>>"


def is_redirect(text: Column) -> Column:
    """Whether a page's text sends readers to another page; false for null."""
    return F.coalesce(F.upper(F.substring(text, 1, 9)) == "#REDIRECT", F.lit(False))


def plain_text(pages: DataFrame) -> DataFrame:
    """The readable text of all ``pages`` (page_id, wiki, title, text) but redirects: page_id, wiki,
    title, plain_text. Null text stays null."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def readable(texts: pd.Series) -> pd.Series:
        return texts.map(markup.plain_text, na_action="ignore")

    return pages.where(~is_redirect(F.col("text"))).select("page_id", "wiki", "title", readable("text").alias("plain_text"))


def infobox_facts(pages: DataFrame) -> DataFrame:
    """One row per field with a value in the infoboxes of ``pages`` (page_id, wiki, text): page_id, wiki,
    box_no, box_type, field, value. Only pages with an infobox go through Python."""
    ship_package(pages.sparkSession)

    @F.pandas_udf(FACTS)
    def facts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [
            {"box_no": number, "box_type": kind, "field": field, "value": value}
            for number, (kind, fields) in enumerate(map(markup.infobox_fields, markup.infoboxes(text)))
            for field, value in fields.items() if value])

    text = F.regexp_replace("text", "(?s)<!--.*?-->", "")
    return (pages.select("page_id", "wiki", text.alias("text")).where(F.col("text").rlike(r"(?i)\{\{\s*infobox"))
            .select("page_id", "wiki", F.inline(facts("text"))))
