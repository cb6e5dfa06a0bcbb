-- Stored interests plus topics first seen in the user profiles.
result AS (SELECT CAST(interest_id AS BIGINT) AS interest_id, interest_name FROM interest)
SELECT * FROM result
