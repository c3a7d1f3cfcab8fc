-- The latest record of each ball.
SELECT *
FROM ball_records
WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, inning, "over", ball ORDER BY record_id DESC) = 1
