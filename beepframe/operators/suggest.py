"""Construct suggestions for unannotated rating items, learned from coded ones.

A multinomial naive Bayes model over the words of the variable name,
description and details, trained with Spark ML on every variable that
coders already labelled. Training and prediction are distributed jobs;
the model holds one weight per (word bucket, construct).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beepframe.functions.columns import is_blank

FEATURE_BUCKETS = 1 << 14

# Words of the prompt template shared by nearly every item; they carry no
# information about the construct.
TEMPLATE_WORDS = ["how", "do", "you", "feel", "right", "now", "to", "what", "extent", "of", "the", "a", "are", "is"]


def first_term(construct: str | Column = "construct") -> Column:
    """The first comma-separated construct term, trimmed and lower-cased."""
    c = F.col(construct) if isinstance(construct, str) else construct
    return F.lower(F.trim(F.split(c, ",").getItem(0)))


def item_text(sheet: DataFrame) -> DataFrame:
    """Text the model reads: name (underscores as spaces), description and details."""
    return sheet.withColumn(
        "_text",
        F.lower(
            F.concat_ws(" ", F.regexp_replace(F.coalesce("name", F.lit("")), "_", " "), F.coalesce("description", F.lit("")), F.coalesce("details", F.lit("")))
        ),
    )


def labelled_rows(coding_sheet: DataFrame) -> DataFrame:
    """Coding-sheet rows with a construct, labelled by its first term."""
    return (
        item_text(coding_sheet.filter(~is_blank("construct")))
        .withColumn("label_text", first_term())
        .filter(F.col("label_text") != "")
    )


def fit(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Train the text pipeline on labelled coding-sheet rows.

    Labels are indexed before training and turned back into terms after
    prediction, so the returned model needs no label column to predict.
    """
    text = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^a-z0-9]+", minTokenLength=2),
        StopWordsRemover(inputCol="_words", outputCol="_terms", stopWords=TEMPLATE_WORDS),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=FEATURE_BUCKETS),
    ]
    indexer = StringIndexer(inputCol="label_text", outputCol="_label").fit(labelled)
    features = PipelineModel(stages=text).transform(indexer.transform(labelled))
    nb = NaiveBayes(featuresCol="_tf", labelCol="_label", smoothing=smoothing, modelType="multinomial").fit(features)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=text + [nb, back])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The predicted construct term of each row."""
    return model.transform(item_text(rows)).drop("_text", "_words", "_terms", "_tf", "rawPrediction", "probability", "prediction")


def suggest(coding_sheet: DataFrame) -> DataFrame:
    """A predicted construct term for every rating item without a construct."""
    model = fit(labelled_rows(coding_sheet))
    targets = coding_sheet.filter((F.col("variable_type") == "rating_scale") & is_blank("construct"))
    return predict(model, targets).select("dataset_id", "pos", "name", "predicted")
