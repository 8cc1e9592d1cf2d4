-- Accepted responses: no error and a JSON body; the API key removed from the parameters.
SELECT response_id, provider, endpoint,
  map_from_entries(list_filter(map_entries(params), lambda e: e.key <> 'appid')) AS params,
  body, fetched_at AT TIME ZONE 'UTC' AS extracted_at, provider AS source
FROM responses
WHERE error IS NULL AND coalesce(json_valid(body), false)
