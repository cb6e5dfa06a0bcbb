-- Spend per campaign and day before 2025-05-01 against an even daily share of the budget.
flights AS (
  SELECT campaign_id, budget, campaign_start_date AS s, campaign_end_date AS e,
         campaign_end_date - campaign_start_date + 1 AS days
  FROM campaign WHERE campaign_start_date <= campaign_end_date AND budget > 0),
flight_days AS (
  SELECT campaign_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM flights),
spent AS (
  SELECT campaign_id, event_date AS day, coalesce(sum(ad_cost), 0) AS spend
  FROM fact WHERE event_date IS NOT NULL GROUP BY ALL),
days AS (
  SELECT campaign_id, day, coalesce(spend, 0) AS spend
  FROM flight_days FULL JOIN spent USING (campaign_id, day) WHERE day < DATE '2025-05-01'),
result AS (
  SELECT campaign_id, day, CAST(spend AS DECIMAL(20,2)) AS spend,
         CASE WHEN day BETWEEN s AND e
              THEN CAST((2 * CAST(budget * 100 AS HUGEINT) + days) // (2 * days) AS DECIMAL(38,0)) * 0.01
              ELSE 0 END AS daily_budget,
         CASE sign(spend * days - CASE WHEN day BETWEEN s AND e THEN budget ELSE 0 END)
              WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'even' END AS delivery
  FROM days JOIN flights USING (campaign_id))
SELECT campaign_id, day, spend, CAST(daily_budget AS DECIMAL(20,2)) AS daily_budget, delivery FROM result
