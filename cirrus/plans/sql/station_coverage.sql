-- Share of days reported per station, element and month.
WITH r AS (
  SELECT * FROM climate_data
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1
), m AS (
  SELECT station_id, datatype, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         count(DISTINCT date) AS reported_days
  FROM r GROUP BY ALL
)
SELECT *, CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS month_days,
       reported_days / day(last_day(make_date(year, month, 1))) AS coverage
FROM m
