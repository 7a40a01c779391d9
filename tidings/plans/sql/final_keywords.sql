WITH {questions}, {keyword_replies},
per_request AS (
  SELECT request_id, arg_min(keyword, reply_id) AS model_keyword, arg_min(parse_error, reply_id) AS parse_error
  FROM kr_parsed GROUP BY request_id
)
SELECT v.request_id,
       CASE WHEN p.model_keyword <> '' THEN p.model_keyword ELSE v.keyword END AS keyword,
       CASE WHEN p.model_keyword <> '' THEN 'model' ELSE 'rule' END AS source,
       coalesce(p.parse_error, false) AS parse_error
FROM valid v LEFT JOIN per_request p ON p.request_id = v.request_id
