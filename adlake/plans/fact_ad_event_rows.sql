-- The impression fact without its generated ids.
result AS (SELECT * FROM fact)
SELECT * FROM result
