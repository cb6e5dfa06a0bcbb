-- Click-through rate by the number of a user's view of one campaign.
seen AS (
  SELECT was_clicked, rank() OVER (PARTITION BY campaign_id, user_id ORDER BY event_ts) AS exposure
  FROM fact WHERE event_ts IS NOT NULL),
result AS (
  SELECT exposure, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks FROM seen GROUP BY 1)
SELECT exposure, impressions, clicks,
       CAST(CAST((20000 * clicks + impressions) // (2 * impressions) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS ctr
FROM result
