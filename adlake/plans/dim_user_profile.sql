-- The user profile dimension.
result AS (SELECT * FROM user_profile)
SELECT * FROM result
