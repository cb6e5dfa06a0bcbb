-- Stored advertiser names that differ only by punctuation, white space, accents or case.
keyed AS (
  SELECT *, lower(strip_accents(regexp_replace(advertiser_name, '[\p{P}\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'))) AS k
  FROM stored_advertisers),
alike AS (SELECT *, count(*) OVER w AS n, min(advertiser_id) OVER w AS group_id FROM keyed WHERE k <> ''
          WINDOW w AS (PARTITION BY k))
SELECT group_id, advertiser_id, advertiser_name FROM alike WHERE n > 1
