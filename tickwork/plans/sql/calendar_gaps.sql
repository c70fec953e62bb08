islands AS (
  SELECT day, is_holiday, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM cal WHERE NOT workday
)
SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_days,
  CAST(count(*) FILTER (WHERE is_holiday) AS INTEGER) AS n_holidays
FROM islands GROUP BY grp
