-- Users linked to their interests.
result AS (SELECT user_id, CAST(interest_id AS BIGINT) AS interest_id FROM user_interest)
SELECT * FROM result
