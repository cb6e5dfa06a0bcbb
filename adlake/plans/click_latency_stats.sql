-- Latency from impression to click per device.
timed AS (SELECT device, lower(strip_accents(device)) AS k, CAST(epoch(click_ts) - epoch(event_ts) AS BIGINT) AS latency
          FROM fact WHERE was_clicked AND click_ts IS NOT NULL AND event_ts IS NOT NULL AND click_ts >= event_ts),
result AS (
  SELECT min(device) AS device, CAST(count(*) AS BIGINT) AS clicks_timed, avg(latency) AS avg_latency_seconds,
         CAST(quantile_disc(latency, 0.5) AS BIGINT) AS median_latency_seconds, CAST(max(latency) AS BIGINT) AS max_latency_seconds
  FROM timed GROUP BY k)
SELECT * FROM result
