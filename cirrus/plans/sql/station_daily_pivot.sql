-- One wide row per station and day.
WITH r AS (
  SELECT * FROM climate_data
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1
)
SELECT station_id, date, max(location_id) AS location_id,
  max(value) FILTER (WHERE datatype = 'TMAX') AS tmax, max(value) FILTER (WHERE datatype = 'TMIN') AS tmin,
  max(value) FILTER (WHERE datatype = 'PRCP') AS prcp, max(value) FILTER (WHERE datatype = 'SNOW') AS snow
FROM r GROUP BY station_id, date
