"""Headline words that rise in a category, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import pub_day
from feedmart.functions.text import title_key

TOP_WORDS = 10
DAYS_BEFORE = 7


def daily_words(core: DataFrame) -> DataFrame:
    """(category_id, day, word, n): the distinct articles whose headline holds the word; a word is a run of letters."""
    words = F.array_distinct(F.regexp_extract_all(title_key(F.col("title")), F.lit(r"(\p{L}+)")))
    articles = core.where("title is not null and news_id is not null and pub_date is not null").select("category_id", pub_day(F.col("pub_date")).alias("day"), "news_id", "title")
    each = articles.distinct().select("category_id", "day", "news_id", F.explode(words).alias("word")).distinct()
    return each.groupBy("category_id", "day", "word").agg(F.count("*").alias("n"))


def trending_words(core: DataFrame, top: int = TOP_WORDS, days: int = DAYS_BEFORE) -> DataFrame:
    """Per category and day the words whose count exceeds their mean over the calendar days before by most.

    A window over one word holds a row per day at most. Means are compared without division, so ties are exact.
    """
    before = Window.partitionBy("category_id", "word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counted = daily_words(core).withColumn("prior_n", F.coalesce(F.sum("n").over(before), F.lit(0)))
    rise = F.lit(days) * F.col("n") - F.col("prior_n")
    order = Window.partitionBy("category_id", "day").orderBy(rise.desc(), "word")
    ranked = counted.where(rise > 0).withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select("category_id", "day", "position", "word", "n", "prior_n")


TRENDING_WORDS_SQL = r"""
WITH words AS (
  SELECT DISTINCT category_id, pub_date::DATE AS day, news_id,
    unnest(regexp_extract_all(lower(nfc_normalize(title)), '\p{L}+')) AS word
  FROM core_data WHERE title IS NOT NULL
), counts AS (SELECT category_id, day, word, count(DISTINCT news_id) AS n FROM words GROUP BY ALL),
prior AS (
  SELECT a.category_id, a.day, a.word, a.n, coalesce(sum(b.n), 0) AS prior_n
  FROM counts a LEFT JOIN counts b
    ON b.category_id = a.category_id AND b.word = a.word AND b.day BETWEEN a.day - 7 AND a.day - 1
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id, day ORDER BY 7 * n - prior_n DESC, word) AS position
  FROM prior WHERE 7 * n > prior_n
)
SELECT category_id, day, position::INT AS position, word, n::BIGINT AS n, prior_n::BIGINT AS prior_n FROM ranked WHERE position <= 10
"""
