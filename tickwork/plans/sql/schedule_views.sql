-- Shared DuckDB definitions of the typed inputs, the plan and the log, used by the
-- reference queries beside it. Each query file is appended to this WITH list.
-- Parameters: plan range 2025-01-01 to 2025-03-31, calendar 2024-10-01 to 2025-06-30,
-- nominal months 2024-11 to 2025-04.
typed_rules AS (
  SELECT jid, title, sp_name,
    CASE lower(regexp_replace(active, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
    CASE lower(regexp_replace(workdays, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN true WHEN 'false' THEN false END AS workdays,
    days_of_month, days_of_week, hour, minute, if_non_wd, class, hierarchy
  FROM job_rules
  WHERE (active IS NULL OR lower(regexp_replace(active, '^\s+|\s+$', '', 'g')) IN ('true', 'false'))
    AND (workdays IS NULL OR lower(regexp_replace(workdays, '^\s+|\s+$', '', 'g')) IN ('true', 'false'))
),
rules_d AS (
  SELECT jid, title, sp_name, coalesce(active, true) AS active, coalesce(workdays, true) AS workdays,
    coalesce(days_of_month, 'all') AS days_of_month, coalesce(days_of_week, 'all') AS days_of_week,
    hour, minute, coalesce(if_non_wd, 'next') AS if_non_wd, class, hierarchy
  FROM typed_rules
),
lists AS (
  SELECT jid, 'days_of_month' AS field, days_of_month AS value FROM rules_d
  UNION ALL SELECT jid, 'days_of_week', days_of_week FROM rules_d
  UNION ALL SELECT jid, 'hour', hour FROM rules_d
  UNION ALL SELECT jid, 'minute', minute FROM rules_d
),
tokens AS (
  SELECT jid, field, CAST(pos AS INTEGER) AS pos,
    lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS token, n
  FROM (
    SELECT jid, field, len(l) AS n, unnest(l) AS item, generate_subscripts(l, 1) AS pos
    FROM (SELECT jid, field, CASE WHEN value IS NULL THEN [NULL::VARCHAR] ELSE string_split(value, ',') END AS l FROM lists)
  )
),
token_check AS (
  SELECT jid, field, pos, token,
    CASE
      WHEN token IS NULL OR token = '' THEN 'missing'
      WHEN token = 'all' AND field IN ('days_of_month', 'days_of_week') THEN CASE WHEN n = 1 THEN NULL ELSE 'all_in_list' END
      WHEN regexp_full_match(token, '[0-9]+') THEN
        CASE WHEN try_cast(token AS INTEGER) BETWEEN
               CASE field WHEN 'days_of_month' THEN 1 WHEN 'days_of_week' THEN 1 ELSE 0 END AND
               CASE field WHEN 'days_of_month' THEN 31 WHEN 'days_of_week' THEN 7 WHEN 'hour' THEN 23 ELSE 59 END
             THEN NULL ELSE 'range' END
      WHEN field = 'days_of_month' AND token = 'last' THEN NULL
      WHEN field = 'days_of_month' AND regexp_full_match(token, 'last[+-][0-9]+') THEN
        CASE WHEN try_cast(substr(token, 6) AS INTEGER) BETWEEN 0 AND 30 THEN NULL ELSE 'range' END
      ELSE 'malformed'
    END AS reason
  FROM tokens
),
invalid AS (SELECT jid, field, pos, token, reason FROM token_check WHERE reason IS NOT NULL),
plannable AS (
  SELECT r.*,
    lower(regexp_replace(days_of_month, '^\s+|\s+$', '', 'g')) <> 'all' AS is_monthly,
    lower(regexp_replace(days_of_week, '^\s+|\s+$', '', 'g')) <> 'all' AS is_weekly,
    lower(regexp_replace(days_of_month, '^\s+|\s+$', '', 'g')) = 'all'
      AND lower(regexp_replace(days_of_week, '^\s+|\s+$', '', 'g')) = 'all' AS is_daily,
    lower(regexp_replace(if_non_wd, '^\s+|\s+$', '', 'g')) AS policy
  FROM rules_d r
  WHERE active AND jid NOT IN (SELECT jid FROM invalid)
),
holidays AS (
  SELECT hid, holiday, CAST(try_strptime(regexp_replace(day, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) AS day
  FROM holiday_list
  WHERE regexp_full_match(regexp_replace(day, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(regexp_replace(day, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') IS NOT NULL
),
cal AS (
  SELECT CAST(d AS DATE) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    dayofweek(d) NOT IN (0, 6) AND CAST(d AS DATE) NOT IN (SELECT day FROM holidays) AS workday,
    CAST(d AS DATE) IN (SELECT day FROM holidays) AS is_holiday
  FROM range(DATE '2024-10-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
),
rolls AS (
  SELECT c.day,
    (SELECT min(w.day) FROM cal w WHERE w.workday AND w.day >= c.day) AS next_workday,
    (SELECT max(w.day) FROM cal w WHERE w.workday AND w.day <= c.day) AS prev_workday
  FROM cal c
),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-11-01', DATE '2025-05-01', INTERVAL 1 MONTH) t(m)),
dom_tokens AS (
  SELECT DISTINCT p.jid, t.token FROM plannable p JOIN tokens t ON t.jid = p.jid AND t.field = 'days_of_month'
  WHERE p.is_monthly
),
month_end AS (
  SELECT jid, token, month,
    last_day(month) + CASE WHEN token = 'last' THEN 0
                           WHEN token LIKE 'last-%' THEN -try_cast(substr(token, 6) AS INTEGER)
                           ELSE try_cast(substr(token, 6) AS INTEGER) END AS nominal_date
  FROM dom_tokens, months
  WHERE token = 'last' OR token LIKE 'last-%' OR token LIKE 'last+%'
),
monthly AS (
  SELECT DISTINCT jid, nominal_date FROM (
    SELECT jid, month + (try_cast(token AS INTEGER) - 1) AS nominal_date
    FROM dom_tokens, months
    WHERE regexp_full_match(token, '[0-9]+') AND try_cast(token AS INTEGER) <= day(last_day(month))
    UNION ALL
    SELECT jid, nominal_date FROM month_end WHERE nominal_date >= month
  )
),
weekly AS (
  SELECT DISTINCT p.jid, CAST(w.d AS DATE) AS nominal_date
  FROM plannable p
  JOIN tokens t ON t.jid = p.jid AND t.field = 'days_of_week'
  JOIN range(DATE '2024-11-01', DATE '2025-05-01', INTERVAL 1 DAY) w(d) ON dayofweek(w.d) + 1 = try_cast(t.token AS INTEGER)
  WHERE p.is_weekly
),
daily AS (
  SELECT p.jid, c.day FROM plannable p JOIN cal c ON c.day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  WHERE p.is_daily AND (c.workday OR NOT p.workdays)
),
entries AS (
  SELECT jid, 'monthly' AS cadence, nominal_date FROM monthly
  UNION ALL SELECT jid, 'weekly', nominal_date FROM weekly
),
rolled AS (
  SELECT e.jid, e.cadence, e.nominal_date, p.policy, c.workday,
    CASE p.policy WHEN 'next' THEN r.next_workday WHEN 'prev' THEN r.prev_workday ELSE e.nominal_date END AS day
  FROM entries e JOIN plannable p USING (jid) JOIN rolls r ON r.day = e.nominal_date JOIN cal c ON c.day = e.nominal_date
),
run_dates AS (
  SELECT jid, day, count(*) AS n_sources FROM (
    SELECT jid, cadence, nominal_date, day FROM rolled
    UNION ALL SELECT jid, 'daily', day, day FROM daily
  ) WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  GROUP BY jid, day
),
run_times AS (
  SELECT DISTINCT p.jid, try_cast(h.token AS INTEGER) AS run_hr, try_cast(m.token AS INTEGER) AS run_mn
  FROM plannable p
  JOIN tokens h ON h.jid = p.jid AND h.field = 'hour'
  JOIN tokens m ON m.jid = p.jid AND m.field = 'minute'
),
occ AS (
  SELECT p.jid AS jkey, p.title, p.sp_name, d.day,
    printf('%02d:%02d:00', t.run_hr, t.run_mn) AS st_time,
    CAST(d.day AS TIMESTAMP) + to_minutes(t.run_hr * 60 + t.run_mn) AS run_ts,
    p.class, p.hierarchy, d.n_sources
  FROM run_dates d JOIN run_times t USING (jid) JOIN plannable p USING (jid)
),
att AS (
  SELECT jkey, run_ts, started_at, ended_at, error_message, first_delivered_at, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY jkey, run_ts ORDER BY delivered_at, ended_at IS NULL,
        started_at NULLS FIRST, ended_at NULLS FIRST, error_message NULLS FIRST) AS rn,
      min(delivered_at) OVER (PARTITION BY jkey, run_ts) AS first_delivered_at,
      count(*) OVER (PARTITION BY jkey, run_ts) AS copies
    FROM run_attempts
  ) WHERE rn = 1
),
outc AS (
  SELECT jkey, run_ts, CAST(ended_at AS DATE) AS day, started_at, ended_at,
    CASE WHEN error_message IS NOT NULL THEN 'failure' ELSE 'success' END AS stat,
    coalesce(error_message, 'job ran successfully') AS descr
  FROM att WHERE ended_at IS NOT NULL
),
ticks AS (SELECT DISTINCT tick FROM poll_ticks WHERE tick IS NOT NULL),
ev AS (
  SELECT DISTINCT event_id, ts, lower(regexp_replace(proc_name, '^\s+|\s+$', '', 'g')) AS proc_name, run_id, kind,
    lower(regexp_replace(section, '^\s+|\s+$', '', 'g')) AS section, message
  FROM step_events_raw
),
runs AS (
  SELECT proc_name, run_id,
    min(ts) FILTER (WHERE kind = 'run_start') AS started_at,
    max(ts) FILTER (WHERE kind = 'run_end') AS ended_at,
    count(*) FILTER (WHERE kind = 'section') AS n_sections,
    count(*) FILTER (WHERE kind = 'error') AS n_errors
  FROM ev GROUP BY proc_name, run_id
)
