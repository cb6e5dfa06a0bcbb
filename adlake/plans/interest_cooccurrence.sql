-- Users holding each pair of interests together.
result AS (
  SELECT CAST(a.interest_id AS BIGINT) AS interest_a, CAST(b.interest_id AS BIGINT) AS interest_b,
         CAST(count(*) AS BIGINT) AS users
  FROM user_interest a JOIN user_interest b ON a.user_id = b.user_id AND a.interest_id < b.interest_id
  GROUP BY a.interest_id, b.interest_id)
SELECT * FROM result
