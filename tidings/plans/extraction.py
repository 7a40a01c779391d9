"""Asking a language model to extract search terms from questions, with stored replies.

The caller supplies `client_factory`, a function returning a client that maps a prompt to the
model's raw reply text; one client is made per partition. Each distinct question is asked once
per task, and replies are written to a table before anything reads them, so a recomputed stage
never calls the model again and costs and answers stay fixed. A failed call stores a null
reply."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.plans.answers import answer
from tidings.plans.replies import choose_keywords
from tidings.session import fresh_dir
from tidings.sources import requests as rq
from tidings.sources.tables import article_index, request_log

KEYWORD_TASK = "keyword"
STRUCTURED_TASK = "structured"

# Prompt asking for one keyword or noun phrase as a JSON object.
KEYWORD_PROMPT = (
    "Extract the single most useful search term from the question below. "
    "Answer with one JSON object and nothing else, of the form "
    '{{"keyword": "<word or short noun phrase>"}}, or {{"keyword": null}} when the question '
    "has no clear subject.\n\nQuestion: {question}"
)

# Prompt asking for the six structured search fields as a JSON object.
STRUCTURED_PROMPT = (
    "Someone is looking for product reviews and writes:\n\n{question}\n\n"
    "Turn this into a search. Your whole answer is a JSON object. Its string entries are called "
    "keyword, product, user and sentiment; min_score and max_score are whole stars, one to five. "
    "Leave out every entry that the request says nothing about."
)

REPLY_SCHEMA = "question STRING, reply STRING"

Client = Callable[[str], str | None]
#: Takes a table of distinct questions and returns (question, reply).
Ask = Callable[[DataFrame], DataFrame]


def _asker(client_factory: Callable[[], Client], prompt: str):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            replies = []
            for question in pdf["question"]:
                try:
                    replies.append(client(prompt.format(question=question)))
                except Exception:
                    replies.append(None)
            yield pd.DataFrame({"question": pdf["question"], "reply": replies})

    return ask


def through_client(client_factory: Callable[[], Client], prompt: str) -> Ask:
    """Asks by sending the filled-in prompt to a client made once per partition."""
    return lambda questions: questions.mapInPandas(_asker(client_factory, prompt), REPLY_SCHEMA)


def ask_model(questions: DataFrame, ask: Ask, task: str, model: str) -> DataFrame:
    """A reply for every row of (request_id, question), in the columns of the stored reply table;
    each distinct question is asked once. Call `store_replies` before using the result: the
    reply_id, unique in that table, is fixed by writing it."""
    replies = ask(questions.select("question").distinct())
    return questions.join(replies, "question", "left").select(
        F.monotonically_increasing_id().alias("reply_id"),
        "request_id",
        F.lit(task).alias("task"),
        F.lit(model).alias("model"),
        F.current_timestamp().alias("replied_at"),
        "reply",
    )


def store_replies(spark: SparkSession, replies: DataFrame, out: str) -> DataFrame:
    """Write replies once and return the stored copy, so they are never asked again."""
    replies.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def model_keywords(
    spark: SparkSession, root: str, client_factory: Callable[[], Client], model: str, out: str | None = None
) -> DataFrame:
    """Ask the model for a keyword for every accepted question; returns the stored replies."""
    valid = rq.valid_questions(request_log(spark, root)).select("request_id", "question")
    asked = ask_model(valid, through_client(client_factory, KEYWORD_PROMPT), KEYWORD_TASK, model)
    return store_replies(spark, asked, out or fresh_dir(spark, "model_keywords"))


def model_structured(
    spark: SparkSession, root: str, client_factory: Callable[[], Client], model: str, out: str | None = None
) -> DataFrame:
    """Ask the model for the six structured fields of every accepted question; returns the
    stored replies."""
    valid = rq.valid_questions(request_log(spark, root)).select("request_id", "question")
    asked = ask_model(valid, through_client(client_factory, STRUCTURED_PROMPT), STRUCTURED_TASK, model)
    return store_replies(spark, asked, out or fresh_dir(spark, "model_structured"))


def ask_and_answer(spark: SparkSession, root: str, ask: Ask, model: str, out: str | None = None) -> DataFrame:
    """Answer every /query request from end to end: ask the model, store its raw replies, parse
    the stored ones, fall back to the rule's keyword, and search. A failed call or an unusable
    reply stays a row of the stored replies."""
    all_questions = rq.questions(request_log(spark, root))
    asked = ask_model(all_questions.filter(F.col("error").isNull()).select("request_id", "question"), ask, KEYWORD_TASK, model)
    replies = store_replies(spark, asked, out or fresh_dir(spark, "model_replies"))
    answered = answer(choose_keywords(all_questions, replies), article_index(spark, root), also=("source",))
    return answered.select("request_id", "query", "keyword", "source", "error", "result_ids")
