"""Picks a question's keyword as a language model would, learned from its stored replies.

Every word of a question, with and without a last s, is a candidate, and so is no keyword at all. A
logistic regression tells from the words around a candidate, its place and its form how likely the
model names it; the likeliest one wins. Nothing but the question is looked at."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.questions import QUESTION_WORD, rule_keyword
from tidings.functions.text import fold_ascii

#: Hashed features of a candidate; the model is one weight for each.
NUM_FEATURES = 1 << 16


def _candidates(questions: DataFrame) -> DataFrame:
    """question, at, keyword (null for none), features of every candidate of distinct questions."""
    words = F.regexp_extract_all(fold_ascii("question"), F.lit(QUESTION_WORD), 0)
    split = questions.select("question").distinct().withColumns({"words": words, "rule": rule_keyword("question")})

    def features(word: Column, i: Column, keyword: Column, cut: bool) -> Column:
        before, after = (F.coalesce(F.get("words", i + d), F.lit("")) for d in (-1, 1))
        left = F.least(F.size("words") - i, F.lit(4)).cast("string")
        form = F.concat(
            F.when(word.rlike("^[a-z]+$"), F.least(F.length(word), F.lit(5)).cast("string")).otherwise("other"),
            F.when(word.endswith("s"), "s").otherwise(""),
            F.lit("-cut" if cut else ""),
        )
        named = {
            "word": word,
            "before": before,
            "after": after,
            "left": left,
            "form": form,
            "left and form": F.concat_ws(" ", left, form),
            "before and form": F.concat_ws(" ", before, form),
            "rule": F.coalesce(keyword == F.col("rule"), F.lit(False)).cast("string"),
        }
        return F.array(*[F.concat(F.lit(f"{k}="), v) for k, v in named.items()])

    def candidate(cut: bool):
        def make(word: Column, i: Column) -> Column:
            keyword = F.substring(word, F.lit(1), F.length(word) - 1) if cut else word
            return F.struct(i.alias("at"), keyword.alias("keyword"), features(word, i, keyword, cut).alias("features"))

        return make

    last = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(""))
    none = F.struct(
        F.lit(-1).alias("at"),
        F.lit(None).cast("string").alias("keyword"),
        F.array(F.lit("none"), F.concat(F.lit("none after "), last)).alias("features"),
    )
    cut = F.filter(F.transform("words", candidate(True)), lambda c: (c["keyword"] != "") & F.get("words", c["at"]).endswith("s"))
    return split.select("question", F.inline(F.concat(F.array(none), F.transform("words", candidate(False)), cut)))


class KeywordModel:
    """Names keywords for questions; without a fitted model, none."""

    def __init__(self, fitted: PipelineModel | None):
        self.fitted = fitted

    def predict(self, questions: DataFrame) -> DataFrame:
        """question, keyword for every distinct question; of equally likely keywords the last."""
        if self.fitted is None:
            return questions.select("question", F.lit(None).cast("string").alias("keyword")).distinct()
        scored = self.fitted.transform(_candidates(questions))
        likely = vector_to_array("probability")[1]
        best = F.max(F.struct(likely.alias("likely"), "at", "keyword")).alias("best")
        return scored.groupBy("question").agg(best).select("question", "best.keyword")


def fit_keyword_model(replies: DataFrame) -> KeywordModel:
    """Learns from (question, keyword) rows; a null or blank keyword means none. A question with
    several replies counts once for each."""
    wanted = F.nullif(fold_ascii(F.trim("keyword")), F.lit(""))
    answers = replies.select("question", wanted.alias("wanted"))
    if answers.isEmpty():
        return KeywordModel(None)
    chosen = F.col("keyword").eqNullSafe(F.col("wanted")).cast("double")
    counted = answers.groupBy("question", "wanted").agg(F.count("*").cast("double").alias("times"))
    examples = _candidates(answers).join(counted, "question").withColumn("label", chosen)
    learner = LogisticRegression(weightCol="times", regParam=1e-4, maxIter=50, standardization=False, featuresCol="hashed")
    hashed = HashingTF(inputCol="features", outputCol="hashed", numFeatures=NUM_FEATURES, binary=True)
    return KeywordModel(Pipeline(stages=[hashed, learner]).fit(examples))
