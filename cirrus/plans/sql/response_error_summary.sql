-- Calls, failures, unparseable bodies and duplicates per provider, endpoint and UTC day.
WITH c AS (
  SELECT provider, endpoint, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS date, body,
         error IS NOT NULL AS failed,
         error IS NULL AND (body IS NULL OR NOT coalesce(json_valid(body), false)) AS not_json
  FROM responses
)
SELECT provider, endpoint, date, count(*) AS calls, count(*) FILTER (WHERE failed) AS failed,
  count(*) FILTER (WHERE not_json) AS not_json,
  count(*) - count(*) FILTER (WHERE failed) - count(*) FILTER (WHERE not_json) AS ok,
  count(*) FILTER (WHERE NOT failed AND NOT not_json) - count(DISTINCT body) FILTER (WHERE NOT failed AND NOT not_json) AS duplicate_bodies
FROM c GROUP BY ALL
