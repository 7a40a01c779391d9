"""From a model's raw replies to answers. Questions, replies and articles are made up."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tidings.plans import extraction
from tidings.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
REPLIES = {
    "anything on fruit": '```json\n{"keyword": "pear"}\n```',
    "cheap apples": "I can't say",
    "apple": None,
}


def test_questions_are_answered_from_stored_replies(spark):
    replies = REPLIES

    def client():
        def ask(prompt):
            reply = replies[prompt.rsplit("Question: ", 1)[-1]]
            if reply is None:
                raise TimeoutError
            return reply

        return ask

    root = tempfile.mkdtemp(prefix="tidings-test-")
    articles = [(1, "a", "an apple", None, None), (2, "b", "a pear", None, None)]
    spark.createDataFrame(articles, SCHEMAS["articles"]).write.parquet(f"{root}/articles.parquet")
    questions = ["anything on fruit", " anything on fruit ", "cheap apples", "apple", ""]
    rows = [(i, T0, 1, "/query", json.dumps({"query": q})) for i, q in enumerate(questions)]
    spark.createDataFrame(rows, SCHEMAS["requests"]).write.parquet(f"{root}/requests.parquet")
    out = f"{root}/model_replies.parquet"
    ask = extraction.through_client(client, extraction.KEYWORD_PROMPT)
    got = {r.request_id: tuple(r)[2:] for r in extraction.ask_and_answer(spark, root, ask, "made-up", out).collect()}
    assert got == {
        0: ("pear", "model", None, [2]),
        1: ("pear", "model", None, [2]),
        2: ("apple", "rule", None, [1]),
        3: ("apple", "rule", None, [1]),
        4: (None, None, "query field required", None),
    }
    stored = spark.read.schema(SCHEMAS["model_replies"]).parquet(out)
    assert stored.select("reply_id").distinct().count() == stored.count() == 4
    assert stored.filter(F.col("reply").isNull()).count() == 1
