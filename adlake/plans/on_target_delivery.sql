-- Delivery and spend that reached the audience named in the targeting criteria.
items AS (
  SELECT campaign_id, trim(unnest(string_split(targeting_criteria, ','))) AS item FROM campaign),
ranges AS (
  SELECT campaign_id, CAST(regexp_extract(item, '(?i)^age (\d+)-(\d+)$', 1) AS BIGINT) AS low,
         CAST(regexp_extract(item, '(?i)^age (\d+)-(\d+)$', 2) AS BIGINT) AS high
  FROM items WHERE regexp_matches(item, '(?i)^age \d+-\d+$')),
topics AS (
  SELECT campaign_id, lower(strip_accents(item)) AS topic FROM items
  WHERE item <> '' AND NOT contains(item, '=') AND NOT regexp_matches(item, '(?i)^age \d+-\d+$')),
pairs AS (
  SELECT campaign_id, user_id, count(*) AS n, sum(ad_cost) AS cost FROM fact GROUP BY ALL),
listed AS (SELECT DISTINCT user_id, lower(strip_accents(interest)) AS topic FROM interest_tokens),
of_age AS (
  SELECT DISTINCT p.campaign_id, p.user_id FROM pairs p JOIN user_profile u USING (user_id)
  JOIN ranges r ON r.campaign_id = p.campaign_id AND u.age BETWEEN r.low AND r.high),
of_topic AS (
  SELECT DISTINCT p.campaign_id, p.user_id FROM pairs p JOIN topics t USING (campaign_id)
  JOIN listed l ON l.user_id = p.user_id AND l.topic = t.topic),
judged AS (
  SELECT p.*, (p.campaign_id NOT IN (SELECT campaign_id FROM ranges) OR a.user_id IS NOT NULL)
          AND (p.campaign_id NOT IN (SELECT campaign_id FROM topics) OR t.user_id IS NOT NULL) AS hit
  FROM pairs p LEFT JOIN of_age a USING (campaign_id, user_id) LEFT JOIN of_topic t USING (campaign_id, user_id)
  WHERE p.campaign_id IN (SELECT campaign_id FROM ranges UNION SELECT campaign_id FROM topics)),
result AS (
  SELECT campaign_id, CAST(sum(n) AS BIGINT) AS impressions,
         CAST(coalesce(sum(n) FILTER (WHERE hit), 0) AS BIGINT) AS on_target,
         coalesce(sum(cost), 0) AS spend, coalesce(sum(cost) FILTER (WHERE hit), 0) AS on_target_spend
  FROM judged GROUP BY 1)
SELECT campaign_id, impressions, on_target,
       CAST(CAST((20000 * on_target + impressions) // (2 * impressions) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS on_target_share,
       CAST(spend AS DECIMAL(20,2)) AS spend, CAST(on_target_spend AS DECIMAL(20,2)) AS on_target_spend
FROM result
