"""Run one job from the command line and print or save its result.

    python -m tidings.cli nl_search /data/tables --show 20
    python -m tidings.cli browse_news /data/tables --out /data/out/browse
"""

from __future__ import annotations

import argparse

from tidings.plans import answers, browse, corpus, history, ingest, learn, migrate, questions, replies, responses, suggest, traffic
from tidings.streaming import alerts as stream_alerts
from tidings.streaming import answers as stream_answers
from tidings.streaming import index as stream_index
from tidings.streaming import ingest as stream_ingest
from tidings.streaming import rising as stream_rising
from tidings.streaming import traffic as stream_traffic

JOBS = {
    "derive_titles": corpus.derive_titles,
    "latest_articles": corpus.latest_articles,
    "category_articles": corpus.category_articles,
    "keyword_search": corpus.keyword_search,
    "category_keyword_search": corpus.category_keyword_search,
    "keyword_top10": corpus.keyword_top10,
    "keyword_page": corpus.keyword_page,
    "page_totals": corpus.page_totals,
    "duplicate_texts": corpus.duplicate_texts,
    "category_front_page": corpus.category_front_page,
    "category_profile": corpus.category_profile,
    "parse_requests": questions.parse_requests,
    "validate_requests": questions.validate_requests,
    "question_tokens": questions.question_tokens,
    "rule_keywords": questions.rule_keywords,
    "question_categories": questions.question_categories,
    "distinct_keywords": questions.distinct_keywords,
    "request_lateness": questions.request_lateness,
    "corpus_index": corpus.corpus_index,
    "nl_search": answers.nl_search,
    "batch_search": answers.batch_search,
    "latest_for_no_keyword": answers.latest_for_no_keyword,
    "unanswered_requests": answers.unanswered_requests,
    "result_previews": answers.result_previews,
    "keyword_match_totals": answers.keyword_match_totals,
    "request_totals": answers.request_totals,
    "nest_results": answers.nest_results,
    "unfence_replies": replies.unfence_replies,
    "parse_replies": replies.parse_replies,
    "final_keywords": replies.final_keywords,
    "nl_search_model": replies.nl_search_model,
    "category_answers": replies.category_answers,
    "compare_models": replies.compare_models,
    "reply_quarantine": replies.reply_quarantine,
    "parse_structured_replies": replies.parse_structured_replies,
    "model_rule_agreement": replies.model_rule_agreement,
    "csv_records": ingest.csv_records,
    "validate_drops": ingest.validate_drops,
    "ingest_report": ingest.ingest_report,
    "ingest_corpus": ingest.ingest_corpus,
    "ingest_folder": ingest.ingest_folder,
    "ingest_replace": ingest.ingest_replace,
    "migrate_corpus": migrate.migrate_corpus,
    "rising_keywords": stream_rising.rising_keywords,
    "browse_news": browse.browse_news,
    "search_pages": browse.search_pages,
    "write_listings": browse.write_listings,
    "repeat_tags": traffic.repeat_tags,
    "repeat_summary": traffic.repeat_summary,
    "approx_top_keywords": traffic.approx_top_keywords,
    "approx_keyword_reach": traffic.approx_keyword_reach,
    "approx_keyword_totals": traffic.approx_keyword_totals,
    "write_responses": responses.write_responses,
    "answer_new_requests": responses.answer_new_requests,
    "answer_stream": stream_answers.answer_stream,
    "stream_unanswered": stream_answers.stream_unanswered,
    "stream_browse_news": stream_answers.stream_browse_news,
    "stream_search_pages": stream_answers.stream_search_pages,
    "ingest_drop_stream": stream_ingest.ingest_drop_stream,
    "request_minute_counts": stream_traffic.request_minute_counts,
    "impute_category": learn.impute_category,
    "learn_question_category": learn.learn_question_category,
    "learn_keywords": learn.learn_keywords,
    "semantic_search": learn.semantic_search,
    "suggest_keywords": suggest.suggest_keywords,
    "answers_at_time": history.answers_at_time,
    "keyword_alerts": stream_alerts.keyword_alerts,
    "grow_index": stream_index.grow_index,
}


def main(argv: list[str] | None = None) -> None:
    from tidings.session import build_session

    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the tables as <name>.parquet (ingest_folder: the CSV files)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = build_session()
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
