-- Audience, impressions and clicks per interest.
per_user AS (SELECT user_id, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks FROM fact GROUP BY user_id),
per_interest AS (
  SELECT ui.interest_id, count(*) AS users, sum(coalesce(p.impressions, 0)) AS impressions,
         sum(coalesce(p.clicks, 0)) AS clicks
  FROM user_interest ui LEFT JOIN per_user p USING (user_id) GROUP BY ui.interest_id),
joined AS (
  SELECT CAST(i.interest_id AS BIGINT) AS interest_id, i.interest_name, CAST(coalesce(p.users, 0) AS BIGINT) AS users,
         CAST(coalesce(p.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(p.clicks, 0) AS BIGINT) AS clicks
  FROM interest i LEFT JOIN per_interest p USING (interest_id)),
result AS (SELECT *, CASE WHEN (CAST(impressions AS HUGEINT)) IS NULL OR (CAST(impressions AS HUGEINT)) = 0 OR (10000 * CAST(clicks AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(10000 * CAST(clicks AS HUGEINT)) * sign(CAST(impressions AS HUGEINT)) * ((2 * abs(10000 * CAST(clicks AS HUGEINT)) + abs(CAST(impressions AS HUGEINT))) // (2 * abs(CAST(impressions AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS ctr FROM joined)
SELECT * FROM result
