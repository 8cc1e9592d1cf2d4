-- Per station, element and calendar month: records, mean, lowest and highest value.
WITH r AS (
  SELECT * FROM climate_data
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1
)
SELECT station_id, datatype, CAST(month(date) AS INTEGER) AS month, count(*) AS records,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM r GROUP BY ALL
