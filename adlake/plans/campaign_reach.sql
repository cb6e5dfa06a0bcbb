-- Exact reach and average frequency per campaign.
grouped AS (SELECT campaign_id, CAST(count(*) AS BIGINT) AS impressions, CAST(count(DISTINCT user_id) AS BIGINT) AS reach FROM fact GROUP BY campaign_id),
result AS (SELECT *, CASE WHEN (CAST(reach AS HUGEINT)) IS NULL OR (CAST(reach AS HUGEINT)) = 0 OR (100 * CAST(impressions AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(100 * CAST(impressions AS HUGEINT)) * sign(CAST(reach AS HUGEINT)) * ((2 * abs(100 * CAST(impressions AS HUGEINT)) + abs(CAST(reach AS HUGEINT))) // (2 * abs(CAST(reach AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_frequency FROM grouped)
SELECT * FROM result
