SELECT e.event_id, e.proc_name, e.run_id, e.ts,
  regexp_replace(CASE WHEN starts_with(e.message, ' | ') THEN substr(e.message, 4) ELSE e.message END, '^\s+|\s+$', '', 'g') AS text
FROM ev e
WHERE e.kind = 'error' AND NOT EXISTS (
  SELECT 1 FROM ev s WHERE s.proc_name = e.proc_name AND s.run_id = e.run_id AND s.kind = 'section'
    AND (s.ts < e.ts OR (s.ts = e.ts AND s.event_id < e.event_id)))
