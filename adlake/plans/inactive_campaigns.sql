-- Campaigns without events in the trailing 30 days.
last_ev AS (SELECT campaign_id, max(event_ts) AS last_event_ts FROM fact GROUP BY campaign_id),
result AS (
  SELECT c.campaign_id, c.campaign_name, c.advertiser_id, c.campaign_end_date, l.last_event_ts
  FROM campaign c LEFT JOIN last_ev l USING (campaign_id)
  WHERE c.campaign_id NOT IN (SELECT campaign_id FROM recent))
SELECT * FROM result
