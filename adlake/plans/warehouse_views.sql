-- The warehouse built from the feed tables, as DuckDB common table expressions.
-- Names compare by lower(strip_accents(x)); ratios are computed in integers
-- (hundredths) so that rounding is exact.
WITH
camp_pre AS (
  SELECT *,
         CASE WHEN campaign_id IS NULL THEN 'missing campaign_id'
              WHEN advertiser_name IS NULL THEN 'missing advertiser_name'
              WHEN length(advertiser_name) > 255 THEN 'advertiser_name too long'
              WHEN length(campaign_name) > 255 THEN 'campaign_name too long'
              WHEN length(ad_slot_size) > 20 THEN 'ad_slot_size too long' END AS pre_reason
  FROM campaign_feed),
camp_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY feed_file, line_no) AS rn
  FROM camp_pre WHERE pre_reason IS NULL),
camp_classified AS (
  SELECT p.*, coalesce(p.pre_reason, CASE WHEN r.rn > 1 THEN 'repeated key' END) AS reason
  FROM camp_pre p LEFT JOIN camp_ranked r ON p.feed_file = r.feed_file AND p.line_no = r.line_no),
adv_spelling AS (
  SELECT advertiser_name, feed_file, line_no, lower(strip_accents(advertiser_name)) AS k,
         row_number() OVER (PARTITION BY lower(strip_accents(advertiser_name)) ORDER BY feed_file, line_no) AS rn
  FROM campaign_feed WHERE advertiser_name IS NOT NULL),
adv_first AS (SELECT advertiser_name, feed_file, line_no, k FROM adv_spelling WHERE rn = 1),
adv_new AS (
  SELECT f.* FROM adv_first f
  WHERE NOT EXISTS (SELECT 1 FROM known_advertisers a WHERE lower(strip_accents(a.advertiser_name)) = f.k)),
advertiser AS (
  SELECT advertiser_id, advertiser_name FROM known_advertisers
  UNION ALL
  SELECT (SELECT coalesce(max(advertiser_id), 0) FROM known_advertisers)
         + row_number() OVER (ORDER BY feed_file, line_no), advertiser_name
  FROM adv_new),
campaign AS (
  SELECT c.campaign_id, a.advertiser_id, c.campaign_name, c.campaign_start_date, c.campaign_end_date,
         c.targeting_criteria, c.ad_slot_size, c.budget, c.remaining_budget
  FROM camp_ranked c
  LEFT JOIN advertiser a ON lower(strip_accents(a.advertiser_name)) = lower(strip_accents(c.advertiser_name))
  WHERE c.rn = 1),
user_pre AS (
  SELECT *,
         CASE WHEN user_id IS NULL THEN 'missing user_id'
              WHEN length(gender) > 20 THEN 'gender too long'
              WHEN length(location) > 100 THEN 'location too long' END AS pre_reason
  FROM user_feed),
user_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY feed_file, line_no) AS rn
  FROM user_pre WHERE pre_reason IS NULL),
user_classified AS (
  SELECT p.*, coalesce(p.pre_reason, CASE WHEN r.rn > 1 THEN 'repeated key' END) AS reason
  FROM user_pre p LEFT JOIN user_ranked r ON p.feed_file = r.feed_file AND p.line_no = r.line_no),
user_kept AS (SELECT * FROM user_ranked WHERE rn = 1),
user_profile AS (
  SELECT user_id, age, gender, location, interests, signup_date FROM user_kept),
interest_lists AS (
  SELECT user_id, feed_file, line_no, string_split(interests, ',') AS l
  FROM user_kept WHERE interests IS NOT NULL),
interest_pieces AS (
  SELECT user_id, feed_file, line_no, unnest(l) AS piece, unnest(range(1, len(l) + 1)) AS pos
  FROM interest_lists),
interest_tokens AS (
  SELECT user_id, CAST(pos AS INTEGER) AS pos,
         regexp_replace(piece, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS interest, feed_file, line_no
  FROM interest_pieces),
int_spelling AS (
  SELECT interest, feed_file, line_no, pos, lower(strip_accents(interest)) AS k,
         row_number() OVER (PARTITION BY lower(strip_accents(interest)) ORDER BY feed_file, line_no, pos) AS rn
  FROM interest_tokens),
int_first AS (SELECT interest, feed_file, line_no, pos, k FROM int_spelling WHERE rn = 1),
int_new AS (
  SELECT f.* FROM int_first f
  WHERE NOT EXISTS (SELECT 1 FROM known_interests i WHERE lower(strip_accents(i.interest_name)) = f.k)),
interest AS (
  SELECT interest_id, interest_name FROM known_interests
  UNION ALL
  SELECT (SELECT coalesce(max(interest_id), 0) FROM known_interests)
         + row_number() OVER (ORDER BY feed_file, line_no, pos), interest
  FROM int_new),
user_interest AS (
  SELECT DISTINCT t.user_id, i.interest_id
  FROM interest_tokens t JOIN interest i ON lower(strip_accents(i.interest_name)) = lower(strip_accents(t.interest))),
ev_classified AS (
  SELECT e.*,
         CASE WHEN e.campaign_id IS NULL THEN 'missing campaign_id'
              WHEN e.user_id IS NULL THEN 'missing user_id'
              WHEN length(e.device) > 50 THEN 'device too long'
              WHEN length(e.location) > 100 THEN 'location too long'
              WHEN e.campaign_id NOT IN (SELECT campaign_id FROM campaign) THEN 'unknown campaign'
              WHEN e.user_id NOT IN (SELECT user_id FROM user_profile) THEN 'unknown user' END AS reason
  FROM ad_event_feed e),
fact AS (
  SELECT batch_id, campaign_id, user_id, device, location,
         CAST(date_trunc('second', event_ts + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS event_ts,
         bid_amount, ad_cost,
         CASE WHEN was_clicked IS NULL THEN NULL ELSE was_clicked = 1 END AS was_clicked,
         CAST(date_trunc('second', click_ts + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS click_ts,
         ad_revenue,
         CAST(date_trunc('second', event_ts + INTERVAL 500 MILLISECOND) AS DATE) AS event_date
  FROM ev_classified WHERE reason IS NULL),
params AS (
  SELECT TIMESTAMP '2025-04-01 00:00:00' AS cutoff),  -- 30 days before 2025-05-01
recent AS (
  SELECT f.* FROM fact f, params p WHERE f.event_ts >= p.cutoff)
