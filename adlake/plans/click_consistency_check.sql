-- Impressions whose click flag and click time disagree.
kinds AS (
  SELECT campaign_id, 'click without time' AS kind FROM ad_event_feed WHERE was_clicked = 1 AND click_ts IS NULL
  UNION ALL
  SELECT campaign_id, 'time without click' FROM ad_event_feed WHERE click_ts IS NOT NULL AND (was_clicked IS NULL OR was_clicked <> 1)
  UNION ALL
  SELECT campaign_id, 'click before impression' FROM ad_event_feed WHERE click_ts < event_ts),
result AS (SELECT campaign_id, kind, CAST(count(*) AS BIGINT) AS rows FROM kinds GROUP BY campaign_id, kind)
SELECT * FROM result
