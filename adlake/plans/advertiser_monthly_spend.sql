-- Monthly delivery and spend per advertiser.
result AS (
  SELECT c.advertiser_id, CAST(date_trunc('month', f.event_date) AS DATE) AS month,
         CAST(count(DISTINCT f.campaign_id) AS BIGINT) AS campaigns, CAST(count(*) AS BIGINT) AS impressions,
         CAST(count(*) FILTER (WHERE f.was_clicked) AS BIGINT) AS clicks,
         CAST(sum(f.ad_cost) AS DECIMAL(20,2)) AS spend, CAST(sum(f.ad_revenue) AS DECIMAL(20,2)) AS revenue
  FROM fact f JOIN campaign c USING (campaign_id) GROUP BY 1, 2)
SELECT * FROM result
