-- Delivery, clicks and spend kept with lower bids.
cuts AS (SELECT unnest([10, 20, 30, 40, 50]) AS cut),
priced AS (
  SELECT *, coalesce(was_clicked, false) AS clicked FROM fact WHERE bid_amount IS NOT NULL AND ad_cost IS NOT NULL),
judged AS (SELECT p.*, cut, bid_amount * (100 - cut) >= ad_cost * 100 AS kept FROM priced p, cuts)
SELECT campaign_id, CAST(cut AS INTEGER) AS cut, count(*) AS impressions, count(*) FILTER (WHERE kept) AS kept_impressions,
       count(*) FILTER (WHERE clicked) AS clicks, count(*) FILTER (WHERE clicked AND kept) AS kept_clicks,
       CAST(sum(ad_cost) AS DECIMAL(20,2)) AS spend,
       CAST(coalesce(sum(ad_cost) FILTER (WHERE kept), 0) AS DECIMAL(20,2)) AS kept_spend
FROM judged GROUP BY campaign_id, cut
