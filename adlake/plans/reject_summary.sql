-- Rejected rows per feed, file and reason.
rejected AS (
  SELECT 'campaigns' AS feed, feed_file, reason FROM camp_classified WHERE reason IS NOT NULL
  UNION ALL SELECT 'users', feed_file, reason FROM user_classified WHERE reason IS NOT NULL
  UNION ALL SELECT 'ad_events', feed_file, reason FROM ev_classified WHERE reason IS NOT NULL),
result AS (SELECT feed, feed_file, reason, CAST(count(*) AS BIGINT) AS rows FROM rejected GROUP BY 1, 2, 3)
SELECT * FROM result
