SELECT tick AS gap_start, nxt AS gap_end, CAST(floor(epoch_us(nxt - tick) / 1000000) AS BIGINT) AS gap_seconds FROM (
  SELECT tick, lead(tick) OVER (ORDER BY tick) AS nxt FROM ticks
) WHERE nxt > tick + INTERVAL 6 MINUTE
