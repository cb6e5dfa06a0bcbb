-- Distribution of impressions per (campaign, user) pair.
pairs AS (SELECT campaign_id, user_id, count(*) AS frequency FROM fact GROUP BY campaign_id, user_id),
result AS (SELECT CAST(frequency AS BIGINT) AS frequency, CAST(count(*) AS BIGINT) AS pairs,
                  CAST(frequency * count(*) AS BIGINT) AS impressions FROM pairs GROUP BY frequency)
SELECT * FROM result
