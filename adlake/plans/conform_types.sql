-- Rows rejected for over-long text per feed and first broken limit.
reasons AS (
  SELECT 'campaigns' AS feed, CASE WHEN length(advertiser_name) > 255 THEN 'advertiser_name too long'
       WHEN length(campaign_name) > 255 THEN 'campaign_name too long' WHEN length(ad_slot_size) > 20 THEN 'ad_slot_size too long' END AS reason
  FROM campaign_feed
  UNION ALL SELECT 'users', CASE WHEN length(gender) > 20 THEN 'gender too long' WHEN length(location) > 100 THEN 'location too long' END FROM user_feed
  UNION ALL SELECT 'ad_events', CASE WHEN length(device) > 50 THEN 'device too long' WHEN length(location) > 100 THEN 'location too long' END FROM ad_event_feed),
result AS (SELECT feed, reason, CAST(count(*) AS BIGINT) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2)
SELECT * FROM result
