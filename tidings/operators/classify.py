"""A text classifier for article categories, trained with Spark ML.

Texts are split into lower-cased words (runs of letters and digits), hashed into term counts,
weighted by inverse document frequency and fed to multinomial naive Bayes. Training and
scoring are distributed; the fitted model is a fixed-size table of term weights per label."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import unicode_trim

# Hashed term features; the model holds labels x features weights and is shipped to every
# task that scores, so this stays modest.
NUM_FEATURES = 1 << 16


def category_label(category: str = "category"):
    """Training label: the category trimmed of white space and lower-cased; null if empty."""
    return F.nullif(F.lower(unicode_trim(category)), F.lit(""))


class CategoryModel:
    """A fitted feature pipeline and classifier, with the label names by index."""

    def __init__(self, pipeline: PipelineModel, labels: list[str]):
        self.pipeline = pipeline
        self.labels = labels

    def predict(self, df: DataFrame, text_col: str = "text", out_col: str = "predicted") -> DataFrame:
        """Adds `out_col`, the predicted label, to rows with a text column."""
        scored = self.pipeline.transform(df.withColumn("_text", F.col(text_col)))
        named = IndexToString(inputCol="prediction", outputCol=out_col, labels=self.labels).transform(scored)
        return named.drop("_text", "_words", "_tf", "_features", "rawPrediction", "probability", "prediction")


def fit_category_model(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> CategoryModel:
    """Fit tokeniser, term hashing, IDF and naive Bayes on (text, label) rows."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label_index").fit(labelled)
    training = indexer.transform(labelled).withColumn("_text", F.col(text_col))
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="label_index", modelType="multinomial", smoothing=0.1),
    ]
    return CategoryModel(Pipeline(stages=stages).fit(training), list(indexer.labels))
