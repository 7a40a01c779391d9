WITH r AS (SELECT request_id, any_value(ts) AS ts FROM requests GROUP BY request_id),
p AS (
  SELECT request_id, ts,
         max(ts) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM r
)
SELECT request_id, ts,
       CASE WHEN prior > ts THEN epoch_us(prior) - epoch_us(ts) ELSE 0 END AS lateness_us
FROM p
