WITH r AS (
  SELECT reply_id, any_value(request_id) AS request_id, trim(any_value(reply), {spaces}) AS t
  FROM model_replies WHERE task = 'structured' GROUP BY reply_id
),
o AS (SELECT *, coalesce(try(json_type(t)) = 'OBJECT', false) AS ok FROM r)
SELECT reply_id, request_id,
  CASE WHEN ok AND try(json_type(t, '$.keyword')) = 'VARCHAR' THEN json_extract_string(t, '$.keyword') END AS keyword,
  CASE WHEN ok AND try(json_type(t, '$.min_score')) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(t, '$.min_score') AS INTEGER) END AS min_score,
  CASE WHEN ok AND try(json_type(t, '$.max_score')) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(t, '$.max_score') AS INTEGER) END AS max_score,
  CASE WHEN ok AND try(json_type(t, '$.product')) = 'VARCHAR' THEN json_extract_string(t, '$.product') END AS product,
  CASE WHEN ok AND try(json_type(t, '$.user')) = 'VARCHAR' THEN json_extract_string(t, '$.user') END AS "user",
  CASE WHEN ok AND try(json_type(t, '$.sentiment')) = 'VARCHAR' THEN json_extract_string(t, '$.sentiment') END AS sentiment,
  NOT ok AS parse_error
FROM o
