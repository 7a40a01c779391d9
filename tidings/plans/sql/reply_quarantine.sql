WITH {keyword_replies},
r AS (
  SELECT reply_id, any_value(request_id) AS request_id, any_value(task) AS task, any_value(reply) AS reply
  FROM model_replies GROUP BY reply_id
),
c AS (
  SELECT r.reply_id, r.request_id, r.task, r.reply,
         CASE WHEN r.task = 'keyword' THEN k.cleaned ELSE trim(r.reply, {spaces}) END AS cleaned
  FROM r LEFT JOIN kr_clean k ON k.reply_id = r.reply_id
)
SELECT reply_id, request_id, task,
       CASE WHEN reply IS NULL THEN 'no reply' ELSE 'not a json object' END AS reason
FROM c
WHERE reply IS NULL OR NOT coalesce(try(json_type(cleaned)) = 'OBJECT', false)
