-- Repeated keys in the campaign and user feeds.
c AS (SELECT campaign_id AS key_value, feed_file, line_no,
             first_value(feed_file) OVER w AS kept_file, first_value(line_no) OVER w AS kept_line,
             row_number() OVER w AS rn
      FROM campaign_feed WHERE campaign_id IS NOT NULL WINDOW w AS (PARTITION BY campaign_id ORDER BY feed_file, line_no)),
u AS (SELECT user_id AS key_value, feed_file, line_no,
             first_value(feed_file) OVER w AS kept_file, first_value(line_no) OVER w AS kept_line,
             row_number() OVER w AS rn
      FROM user_feed WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY feed_file, line_no)),
result AS (
  SELECT 'campaigns' AS feed, key_value, feed_file, line_no, kept_file, kept_line FROM c WHERE rn > 1
  UNION ALL SELECT 'users', key_value, feed_file, line_no, kept_file, kept_line FROM u WHERE rn > 1)
SELECT * FROM result
