-- CTR by hour of day and device.
grouped AS (
  SELECT CAST(hour(event_ts) AS INTEGER) AS hour, min(device) AS device, CAST(count(*) AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE was_clicked) AS BIGINT) AS clicks
  FROM fact WHERE event_ts IS NOT NULL GROUP BY hour(event_ts), lower(strip_accents(device))),
result AS (SELECT *, CASE WHEN (CAST(impressions AS HUGEINT)) IS NULL OR (CAST(impressions AS HUGEINT)) = 0 OR (10000 * CAST(clicks AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(10000 * CAST(clicks AS HUGEINT)) * sign(CAST(impressions AS HUGEINT)) * ((2 * abs(10000 * CAST(clicks AS HUGEINT)) + abs(CAST(impressions AS HUGEINT))) // (2 * abs(CAST(impressions AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS ctr FROM grouped)
SELECT * FROM result
