WITH r AS (
  SELECT request_id, any_value(ts) AS ts, any_value(client_id) AS client_id,
         any_value(route) AS route, any_value(payload) AS payload
  FROM requests GROUP BY request_id
),
pieces AS (
  SELECT request_id,
         list_filter(string_split(payload, '&'), lambda p: p <> '') AS parts
  FROM r WHERE route <> '/query'
),
entries AS (
  SELECT request_id,
         list_transform(parts, lambda p: struct_pack(
           k := coalesce(try(url_decode(replace(split_part(p, '=', 1), '+', ' '))), replace(split_part(p, '=', 1), '+', ' ')),
           v := CASE WHEN strpos(p, '=') > 0
                     THEN coalesce(try(url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' '))), replace(substr(p, strpos(p, '=') + 1), '+', ' '))
                     ELSE '' END
         )) AS e
  FROM pieces
),
firsts AS (
  SELECT request_id,
         list_filter(e, lambda x, i: list_position(list_transform(e, lambda y: y.k), x.k) = i) AS f
  FROM entries
)
SELECT r.request_id, r.ts, r.client_id, r.route,
       CASE WHEN r.route = '/query' THEN coalesce(try(json_type(r.payload)) = 'OBJECT', false) END AS body_ok,
       CASE WHEN r.route = '/query' AND try(json_type(r.payload, '$.query')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(r.payload, '$.query') END AS query,
       CASE WHEN r.route <> '/query'
            THEN map_from_entries(list_transform(f.f, lambda x: struct_pack(key := x.k, value := x.v))) END AS params
FROM r LEFT JOIN firsts f ON f.request_id = r.request_id
