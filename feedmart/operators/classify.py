"""Learning shared categories from headlines, and forecasting daily volume.

A Spark ML pipeline (word tokens, hashed term frequencies, IDF weights and a
multinomial naive Bayes model) learns the shared category from the headlines
of loaded articles. Training and scoring are distributed Spark jobs; the
model is small (one weight per category and hashed term) and is stored for
reuse. It serves two purposes:

* ``category_from_title`` assigns a category to raw items whose publisher is
  known but whose label cannot be mapped;
* ``label_mapping_suggestions`` votes, per unmapped label, on the category
  its headlines most often look like — a starting point for extending the
  taxonomy.

``daily_volume_forecast`` predicts each category's articles for the coming
week from the same weekday over the last four weeks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import iso_weekday, pub_day
from feedmart.operators.quality import with_load_failure
from feedmart.sources.taxonomy import Taxonomy

UNMAPPABLE = ("null_label", "unknown_label", "no_category")


def training_examples(core: DataFrame, categories: DataFrame) -> DataFrame:
    """(news_id, title, category): one example per article and known category, from its least title."""
    known = core.where(F.col("title").isNotNull()).join(categories.select("category_id"), "category_id", "left_semi")
    return known.groupBy("news_id", "category_id").agg(F.min("title").alias("title")).select(
        "news_id", "title", F.col("category_id").cast("string").alias("category")
    )


def title_pipeline(examples: DataFrame, smoothing: float = 0.5) -> Pipeline:
    """Tokens, hashed term frequencies, IDF and naive Bayes; classes are category ids as text.

    The category index is fitted up front so the prediction can be mapped back
    to the category id by the pipeline itself.
    """
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    return Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labelsArray[0]),
        ]
    )


def held_out_accuracy(examples: DataFrame, seed: int = 42, train_share: float = 0.8) -> float:
    """Accuracy on a random held-out share of single-category articles, training on the rest."""
    single = examples.join(
        examples.groupBy("news_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") == 1), "news_id", "left_semi"
    )
    train, test = single.randomSplit([train_share, 1 - train_share], seed=seed)
    model = title_pipeline(single).fit(train)
    scored = model.transform(test)
    row = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else 0.0


def fit_title_model(examples: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit on all examples; store the model under ``path``, which must not exist yet, when given."""
    model = title_pipeline(examples).fit(examples)
    if path:
        model.save(path)
    return model


def unmappable_items(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """(guid, title): raw items of registered publishers whose label cannot be mapped, by least title."""
    flagged = with_load_failure(raw, taxonomy, check_ids=False).where(
        F.col("reason").isin(*UNMAPPABLE) & F.col("guid").isNotNull() & F.col("title").isNotNull()
    )
    return flagged.groupBy("guid").agg(F.min("title").alias("title"))


def predict(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Items with ``predicted_category_id`` and ``score``, the model's probability of that category."""
    scored = model.transform(items)
    return scored.select(
        *[c for c in items.columns if c != "title"],
        F.col("predicted_category").cast("bigint").alias("predicted_category_id"),
        F.array_max(vector_to_array("probability")).alias("score"),
    )


def category_from_title(model: PipelineModel, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return predict(model, unmappable_items(raw, taxonomy))


def label_mapping_suggestions(model: PipelineModel, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per unmapped label text: the category most of its headlines are predicted as, with its share of votes."""
    flagged = with_load_failure(raw, taxonomy, check_ids=False).where(
        F.col("reason").isin("unknown_label", "no_category") & F.col("title").isNotNull()
    )
    votes = predict(model, flagged.select(F.col("category").alias("label_text"), "reason", "title"))
    per_category = votes.groupBy("label_text", "reason", "predicted_category_id").agg(F.count(F.lit(1)).alias("votes"))
    per_label = per_category.groupBy("label_text", "reason").agg(
        F.max(F.struct("votes", (-F.col("predicted_category_id")).alias("neg_id"))).alias("_best"),
        F.sum("votes").alias("rows"),
    )
    names = taxonomy.small("categories").select(F.col("category_id").alias("suggested_category_id"), "category_name")
    return per_label.select(
        F.col("label_text").alias("label"),
        "reason",
        (-F.col("_best.neg_id")).alias("suggested_category_id"),
        "rows",
        (F.col("_best.votes") / F.col("rows")).alias("share"),
    ).join(names, "suggested_category_id", "left").select("label", "reason", "suggested_category_id", "category_name", "rows", "share")


def daily_volume_forecast(
    core: DataFrame, categories: DataFrame, history_end: str | _dt.date, horizon: int = 7, half_life_weeks: float = 2.0
) -> DataFrame:
    """Forecast per category and day of the ``horizon`` days after ``history_end``.

    The forecast for a day is the weighted mean distinct-article count of the
    same ISO weekday since the category's first article, with zero on empty
    days. A week counts half as much as one ``half_life_weeks`` after it.
    """
    end = F.lit(str(history_end)).cast("date")
    day = pub_day(F.col("pub_date")).alias("day")
    past = core.where(pub_day(F.col("pub_date")) <= end)
    daily = past.groupBy("category_id", day).agg(F.count_distinct("news_id").alias("n"))
    since = daily.groupBy("category_id").agg(F.min("day").alias("first_day"))
    grid = since.select("category_id", F.explode(F.sequence("first_day", end)).alias("day"))
    weight = F.pow(F.lit(0.5), F.floor(F.date_diff(end, "day") / 7) / half_life_weeks)
    filled = grid.join(daily, ["category_id", "day"], "left").select(
        "category_id", iso_weekday(F.col("day")).alias("iso_dow"), F.coalesce("n", F.lit(0)).alias("n"), weight.alias("weight")
    )
    mean = F.sum(F.col("n") * F.col("weight")) / F.sum("weight")
    profile = filled.groupBy("category_id", "iso_dow").agg(mean.alias("forecast_n"))
    future = categories.select(
        "category_id", "category_name", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date")
    ).withColumn("iso_dow", iso_weekday(F.col("forecast_date")))
    return future.join(profile, ["category_id", "iso_dow"], "left").select(
        "category_id",
        "category_name",
        "forecast_date",
        F.date_diff("forecast_date", end).cast("int").alias("horizon_days"),
        F.coalesce("forecast_n", F.lit(0.0)).alias("forecast_n"),
    )
