-- Stored advertisers plus those first seen in the campaign feed.
result AS (SELECT CAST(advertiser_id AS BIGINT) AS advertiser_id, advertiser_name FROM advertiser)
SELECT * FROM result
