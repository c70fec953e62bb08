SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS n_days,
  CAST(count(*) FILTER (WHERE workday) AS INTEGER) AS n_workdays,
  CAST(count(*) FILTER (WHERE is_holiday AND day_of_week BETWEEN 2 AND 6) AS INTEGER) AS n_holidays
FROM cal GROUP BY 1
