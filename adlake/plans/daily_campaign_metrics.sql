-- Daily impressions, clicks, spend and revenue per campaign.
result AS (
  SELECT campaign_id, event_date, CAST(count(*) AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE was_clicked) AS BIGINT) AS clicks,
         CAST(sum(ad_cost) AS DECIMAL(20,2)) AS spend, CAST(sum(ad_revenue) AS DECIMAL(20,2)) AS revenue
  FROM fact GROUP BY campaign_id, event_date)
SELECT * FROM result
