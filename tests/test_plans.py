"""Physical plan checks: top-k operators, pushed filters and pruned columns."""

from tidings.plans import answers, corpus


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_uses_distributed_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(corpus.latest_articles(spark, sf001))


def test_front_page_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(corpus.category_front_page(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_category_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(corpus.category_articles(spark, sf001, "sport"))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,sport)]" in plan


def test_keyword_search_reads_two_columns(spark, sf001):
    plan = plan_of(corpus.keyword_search(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,text:string>" in plan


def test_answers_stay_in_the_jvm(spark, sf001):
    plan = plan_of(answers.nl_search(spark, sf001))
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "BatchEvalPython" not in plan


def test_word_report_moves_lists_of_articles_and_not_each_one(spark, sf001):
    assert "row_id" not in plan_of(corpus.corpus_index(spark, sf001))
