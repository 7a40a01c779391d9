"""DuckDB statements stating what some jobs return, used by the test suite as an independent
check of the Spark plans. Each `<job>.sql` file is a SELECT over views named after the tables;
`{name}` placeholders are filled with the shared fragments below."""

from __future__ import annotations

from importlib import resources

from tidings.functions.csv import NULL_TOKENS

# Python's white space set as DuckDB characters (same set as functions.text.UNICODE_SPACES).
SPACES = "||".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

FOLD = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Distinct /query requests with trimmed question (null when rejected), tokens and keyword.
QUESTIONS = """
q_raw AS (
  SELECT request_id, any_value(ts) AS ts, any_value(client_id) AS client_id,
         any_value(payload) AS payload
  FROM requests WHERE route = '/query' GROUP BY request_id
),
q_trim AS (
  SELECT request_id, ts, client_id,
         CASE WHEN try(json_type(payload)) = 'OBJECT'
                   AND try(json_type(payload, '$.query')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
              THEN trim(json_extract_string(payload, '$.query'), {spaces}) END AS q
  FROM q_raw
),
q_all AS (
  SELECT request_id, ts, client_id,
         CASE WHEN q <> '' THEN q END AS question,
         CASE WHEN q IS NULL OR q = '' THEN 'query field required' END AS error
  FROM q_trim
),
q_tok AS (
  SELECT *, CASE WHEN error IS NULL THEN
           list_filter(regexp_extract_all(lower(question), '[\\p{{L}}\\p{{N}}_]+'),
                       lambda w: regexp_full_match(w, '[a-z]{{4,}}')) END AS tokens
  FROM q_all
),
q_kw AS (SELECT *, rtrim(tokens[-1], 's') AS keyword FROM q_tok),
valid AS (SELECT * FROM q_kw WHERE error IS NULL)
"""

# Distinct keyword-task replies, cleaned, with the parsed keyword and a parse flag.
KEYWORD_REPLIES = """
kr_raw AS (
  SELECT reply_id, any_value(request_id) AS request_id, any_value(reply) AS reply
  FROM model_replies WHERE task = 'keyword' GROUP BY reply_id
),
kr_trim AS (SELECT *, trim(reply, {spaces}) AS t FROM kr_raw),
kr_clean AS (
  SELECT reply_id, request_id, reply,
         trim(regexp_replace(t, '^```(?:json)?\\n((?s:.*?))\\n```$', '\\1'), {spaces}) AS cleaned
  FROM kr_trim
),
kr AS (
  SELECT reply_id, request_id, cleaned,
         coalesce(try(json_type(cleaned)) = 'OBJECT', false) AS ok
  FROM kr_clean
),
kr_parsed AS (
  SELECT reply_id, request_id, cleaned, NOT ok AS parse_error,
         CASE WHEN ok AND try(json_type(cleaned, '$.keyword')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(cleaned, '$.keyword') END AS keyword,
         CASE WHEN ok AND try(json_type(cleaned, '$.category')) = 'VARCHAR'
              THEN json_extract_string(cleaned, '$.category') END AS category
  FROM kr
)
"""

# Articles with folded text.
FOLDED = """
folded_articles AS (
  SELECT row_id, category, text, {fold_text} AS folded FROM articles
)
"""


# Jobs that must return the rows of another one, whose statement they share.
SAME_ROWS = {
}


def fragments() -> dict[str, str]:
    base = {"spaces": SPACES}
    questions = QUESTIONS.format(**base)
    folded = FOLDED.format(fold_text=FOLD.format(x="text"))
    return {
        "keyword_replies": KEYWORD_REPLIES.format(**base),
        "null_tokens": ", ".join(f"'{t}'" for t in NULL_TOKENS),
        "spaces": SPACES,
        "questions": questions,
        "folded_articles": folded,
        "fold_kw": FOLD.format(x="keyword"),
        "fold_kw_k": FOLD.format(x="k.keyword"),
    }


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted([*files, *SAME_ROWS])


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{SAME_ROWS.get(name, name)}.sql").read_text(encoding="utf-8")
    return text.format(**fragments())
