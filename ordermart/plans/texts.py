"""Jobs on names and review texts: words that customers complain with, and one spelling per city."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermart.functions.text import MISSING_TEXT

WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """For each word of the review texts: the reviews that use it, their mean score and their share of scores up to 2.

    A word is a run of letters with their accents, in lower case. The text that stands for a missing one has no words.
    """
    texts = [F.when(F.col(c) != MISSING_TEXT, F.col(c)) for c in ("review_comment_title", "review_comment_message")]
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    scored = reviews.where(F.col("review_score").isNotNull() & ~F.isnan("review_score"))
    return (
        scored.select("review_score", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share"),
        )
    )


def plain_name(name: str) -> str:
    """A name in lower case, without accents, and with single spaces between its words."""
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return WHITE_SPACE.sub(" ", "".join(letters)).strip(" ")


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def city_name_standardisation(customers: DataFrame) -> DataFrame:
    """The spelling of each city that most customers have, beside every spelling in use.

    Customers are counted by spelling first, so names are compared once per
    spelling and a window holds only the spellings of one city.
    """
    spellings = (
        customers.where(F.col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(F.countDistinct("customer_id").alias("customers"))
        .withColumn("name", _plain_names("customer_city"))
        .where("name <> ''")
    )
    best_first = Window.partitionBy("customer_state", "name").orderBy(F.desc("customers"), "customer_city")
    standard = F.first("customer_city").over(best_first)
    return spellings.withColumn("standard_city", standard).select(
        "customer_state", "customer_city", "customers", "standard_city",
        (F.col("standard_city") != F.col("customer_city")).alias("changed"),
    )
