-- Arrival delays per arrival date.
timed AS (SELECT CAST(received_ts AS DATE) AS arrival_date, epoch_us(received_ts) - epoch_us(event_ts) AS d FROM ad_event_feed WHERE event_ts IS NOT NULL),
result AS (
  SELECT arrival_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d > 3600000000) AS BIGINT) AS late_rows,
         CAST(count(*) FILTER (WHERE d > 86400000000) AS BIGINT) AS very_late_rows,
         CAST(max(CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END) AS BIGINT) AS max_delay_seconds
  FROM timed GROUP BY arrival_date)
SELECT * FROM result
