-- The three users of each campaign with most clicks.
pairs AS (SELECT campaign_id, user_id, CAST(count(*) FILTER (WHERE was_clicked) AS BIGINT) AS clicks,
                 CAST(count(*) AS BIGINT) AS impressions FROM fact GROUP BY campaign_id, user_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY clicks DESC, impressions DESC, user_id) AS INTEGER) AS rank FROM pairs),
result AS (SELECT campaign_id, rank, user_id, clicks, impressions FROM ranked WHERE rank <= 3)
SELECT * FROM result
