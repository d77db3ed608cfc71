WITH raw AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT seq, CASE WHEN min_amount = 0 OR lower(CAST(min_amount AS VARCHAR)) = 'nan' THEN NULL ELSE min_amount END AS min_amount, CASE WHEN max_amount = 0 OR lower(CAST(max_amount AS VARCHAR)) = 'nan' THEN NULL ELSE max_amount END AS max_amount FROM raw
