-- Accepted impression lines that agree in every column, and the cost of the repeats.
same AS (
  SELECT batch_id, feed_file, campaign_id, user_id, device, location, event_ts, bid_amount, ad_cost, was_clicked,
         click_ts, ad_revenue, received_ts, count(*) AS n
  FROM ev_classified WHERE reason IS NULL GROUP BY ALL)
SELECT campaign_id, CAST(sum(n) AS BIGINT) AS impressions, CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(coalesce(sum(n - 1) FILTER (WHERE was_clicked = 1), 0) AS BIGINT) AS repeated_clicks,
       CAST(coalesce(sum((n - 1) * ad_cost), 0) AS DECIMAL(20,2)) AS overbilled
FROM same GROUP BY 1 HAVING sum(n - 1) > 0
