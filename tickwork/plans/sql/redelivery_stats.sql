SELECT CAST(delivered_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE rn > 1) AS n_repeats FROM (
  SELECT delivered_at, row_number() OVER (PARTITION BY jkey, run_ts ORDER BY delivered_at) AS rn FROM run_attempts
) GROUP BY 1
