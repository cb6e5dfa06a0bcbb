-- Events naming an unknown campaign or user.
both_ids AS (SELECT campaign_id, user_id FROM ad_event_feed WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL),
result AS (
  SELECT 'campaign' AS reference, campaign_id AS missing_id, CAST(count(*) AS BIGINT) AS events FROM both_ids
  WHERE campaign_id NOT IN (SELECT campaign_id FROM camp_pre WHERE pre_reason IS NULL) GROUP BY campaign_id
  UNION ALL
  SELECT 'user', user_id, CAST(count(*) AS BIGINT) FROM both_ids
  WHERE user_id NOT IN (SELECT user_id FROM user_pre WHERE pre_reason IS NULL) GROUP BY user_id)
SELECT * FROM result
