-- Every delivered version of each campaign, in feed order.
lines AS (
  SELECT c.campaign_id, a.advertiser_id, c.campaign_name, c.campaign_start_date, c.campaign_end_date,
         c.targeting_criteria, c.ad_slot_size, c.budget, c.remaining_budget, c.feed_file, c.line_no
  FROM camp_pre c JOIN advertiser a ON lower(strip_accents(a.advertiser_name)) = lower(strip_accents(c.advertiser_name))
  WHERE c.pre_reason IS NULL),
versioned AS (
  SELECT *, row(advertiser_id, campaign_name, campaign_start_date, campaign_end_date, targeting_criteria,
                ad_slot_size, budget, remaining_budget) AS content FROM lines),
starts AS (
  SELECT *, row_number() OVER w AS n, lag(content) OVER w AS before FROM versioned
  WINDOW w AS (PARTITION BY campaign_id ORDER BY feed_file, line_no)),
result AS (
  SELECT * EXCLUDE (n, before, content), CAST(row_number() OVER w AS INTEGER) AS version,
         lead(line_no) OVER w IS NULL AS is_current
  FROM starts WHERE n = 1 OR content IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY campaign_id ORDER BY feed_file, line_no))
SELECT campaign_id, advertiser_id, campaign_name, campaign_start_date, campaign_end_date, targeting_criteria,
       ad_slot_size, budget, remaining_budget, version, feed_file, line_no, is_current FROM result
