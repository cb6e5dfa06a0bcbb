-- Engagement per signup month.
per_user AS (SELECT user_id, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks FROM fact GROUP BY user_id),
grouped AS (
  SELECT CAST(date_trunc('month', u.signup_date) AS DATE) AS signup_month, CAST(count(*) AS BIGINT) AS users,
         CAST(count(p.user_id) AS BIGINT) AS active_users, CAST(coalesce(sum(p.impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(p.clicks), 0) AS BIGINT) AS clicks
  FROM user_profile u LEFT JOIN per_user p USING (user_id) GROUP BY 1),
result AS (SELECT *, CASE WHEN (CAST(impressions AS HUGEINT)) IS NULL OR (CAST(impressions AS HUGEINT)) = 0 OR (10000 * CAST(clicks AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(10000 * CAST(clicks AS HUGEINT)) * sign(CAST(impressions AS HUGEINT)) * ((2 * abs(10000 * CAST(clicks AS HUGEINT)) + abs(CAST(impressions AS HUGEINT))) // (2 * abs(CAST(impressions AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS ctr FROM grouped)
SELECT * FROM result
