-- Impressions outside their campaign's flight dates.
joined AS (SELECT f.campaign_id, f.event_ts, coalesce(f.event_date < c.campaign_start_date, false) AS before,
                  coalesce(f.event_date > c.campaign_end_date, false) AS after
           FROM fact f JOIN campaign c USING (campaign_id) WHERE f.event_date IS NOT NULL),
result AS (
  SELECT campaign_id, CAST(count(*) FILTER (WHERE before) AS BIGINT) AS events_before,
         CAST(count(*) FILTER (WHERE after) AS BIGINT) AS events_after, min(event_ts) AS first_ts, max(event_ts) AS last_ts
  FROM joined WHERE before OR after GROUP BY campaign_id)
SELECT * FROM result
