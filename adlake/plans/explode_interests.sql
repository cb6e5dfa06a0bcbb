-- One row per listed interest topic.
result AS (SELECT user_id, pos, interest FROM interest_tokens)
SELECT * FROM result
