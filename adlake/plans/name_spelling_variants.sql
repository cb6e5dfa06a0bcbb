-- Spellings of one value per source.
spellings AS (
  SELECT 'advertiser' AS source, advertiser_name AS spelling, count(*) AS rows FROM campaign_feed WHERE advertiser_name IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'device', device, count(*) FROM ad_event_feed WHERE device IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'event_location', location, count(*) FROM ad_event_feed WHERE location IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'user_location', location, count(*) FROM user_feed WHERE location IS NOT NULL GROUP BY 2),
grouped AS (SELECT *, min(spelling) OVER (PARTITION BY source, lower(strip_accents(spelling))) AS canonical,
                      count(*) OVER (PARTITION BY source, lower(strip_accents(spelling))) AS n FROM spellings),
result AS (SELECT source, canonical, spelling, CAST(rows AS BIGINT) AS rows FROM grouped WHERE n >= 2)
SELECT * FROM result
