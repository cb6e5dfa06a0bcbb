-- Rows missing each required value.
result AS (
  SELECT 'campaigns' AS feed, 'campaign_id' AS column_name, CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) AS null_rows FROM campaign_feed
  UNION ALL SELECT 'campaigns', 'advertiser_name', CAST(count(*) FILTER (WHERE advertiser_name IS NULL) AS BIGINT) FROM campaign_feed
  UNION ALL SELECT 'users', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM user_feed
  UNION ALL SELECT 'ad_events', 'campaign_id', CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) FROM ad_event_feed
  UNION ALL SELECT 'ad_events', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM ad_event_feed)
SELECT * FROM result
