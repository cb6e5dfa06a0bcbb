-- Reported remaining budget against budget minus spend.
spent AS (SELECT campaign_id, sum(ad_cost) AS s FROM fact GROUP BY campaign_id),
result AS (
  SELECT c.campaign_id, c.budget, c.remaining_budget, CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS spent,
         CAST(c.budget - coalesce(s.s, 0) AS DECIMAL(20,2)) AS implied_remaining,
         CAST(c.remaining_budget - (c.budget - coalesce(s.s, 0)) AS DECIMAL(20,2)) AS gap
  FROM campaign c LEFT JOIN spent s USING (campaign_id))
SELECT * FROM result
