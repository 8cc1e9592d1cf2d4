-- Monthly precipitation per station.
WITH r AS (
  SELECT * FROM climate_data
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1
)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(value) AS total_mm, count(*) FILTER (WHERE value > 0) AS wet_days, count(*) AS reporting_days,
       max(value) AS max_daily_mm
FROM r WHERE datatype = 'PRCP' GROUP BY ALL
