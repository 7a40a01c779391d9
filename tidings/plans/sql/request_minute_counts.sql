WITH {questions},
r AS (SELECT request_id, any_value(ts) AS ts, any_value(route) AS route FROM requests GROUP BY request_id)
SELECT time_bucket(INTERVAL 1 MINUTE, r.ts) AS window_start, r.route, count(*) AS requests,
       count(*) FILTER (WHERE q.error IS NOT NULL) AS rejected
FROM r LEFT JOIN q_all q ON q.request_id = r.request_id
GROUP BY 1, 2
