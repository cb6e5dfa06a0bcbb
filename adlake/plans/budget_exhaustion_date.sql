-- When each campaign's running spend first reached its budget.
costs AS (SELECT campaign_id, event_ts, sum(ad_cost) AS s FROM fact WHERE event_ts IS NOT NULL AND ad_cost IS NOT NULL GROUP BY campaign_id, event_ts),
running AS (SELECT campaign_id, event_ts, sum(s) OVER (PARTITION BY campaign_id ORDER BY event_ts) AS cum FROM costs),
budgets AS (SELECT campaign_id, budget FROM campaign WHERE budget > 0),
result AS (
  SELECT b.campaign_id, b.budget,
         CAST(coalesce((SELECT sum(s) FROM costs c WHERE c.campaign_id = b.campaign_id), 0) AS DECIMAL(20,2)) AS spent_total,
         (SELECT min(event_ts) FROM running r WHERE r.campaign_id = b.campaign_id AND r.cum >= b.budget) AS exhausted_at
  FROM budgets b)
SELECT * FROM result
