-- Dates of the last year that no complete station response covers, day by day, joined into runs.
WITH calls AS (
  SELECT params['stationid'] AS station_id, params['datatypeid'] AS datatype,
         coalesce(CASE WHEN regexp_full_match(params['startdate'], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(params['startdate'] AS DATE) END,
                  CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - 30) AS lo,
         coalesce(CASE WHEN regexp_full_match(params['enddate'], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(params['enddate'] AS DATE) END,
                  CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS hi,
         coalesce(TRY_CAST(params['limit'] AS BIGINT), 1000) AS most,
         coalesce(json_array_length(body, '$.results'), 0) AS found,
         coalesce(TRY_CAST(json_extract_string(body, '$.metadata.resultset.count') AS DOUBLE), 0) AS existing
  FROM (SELECT * FROM responses WHERE provider = 'noaa_cdo' AND endpoint = 'data' AND error IS NULL
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), days AS (
  SELECT s.station_id, t.datatype, CAST(d.day AS DATE) AS day
  FROM stations s, (VALUES ('TMAX'), ('TMIN'), ('PRCP'), ('SNOW')) t(datatype),
       range(DATE '2024-01-21', DATE '2025-01-21', INTERVAL 1 DAY) d(day)
), missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id, datatype ORDER BY day) AS INTEGER) AS run
  FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.station_id = d.station_id AND c.datatype = d.datatype
                    AND d.day BETWEEN c.lo AND c.hi AND c.found < c.most AND c.found >= c.existing)
)
SELECT station_id, datatype, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY station_id, datatype, run
