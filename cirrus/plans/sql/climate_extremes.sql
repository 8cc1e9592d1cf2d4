-- Monthly extremes per station; ties on a value take the earliest date.
WITH r AS (
  SELECT * FROM climate_data
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1
)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  max(value) FILTER (WHERE datatype = 'TMAX') AS hottest,
  first(date ORDER BY value DESC, date) FILTER (WHERE datatype = 'TMAX' AND value IS NOT NULL) AS hottest_date,
  min(value) FILTER (WHERE datatype = 'TMIN') AS coldest,
  first(date ORDER BY value, date) FILTER (WHERE datatype = 'TMIN' AND value IS NOT NULL) AS coldest_date,
  max(value) FILTER (WHERE datatype = 'PRCP') AS wettest,
  sum(value) FILTER (WHERE datatype = 'SNOW') AS snow_total
FROM r GROUP BY ALL
