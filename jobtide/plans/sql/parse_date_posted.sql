WITH raw AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT seq, CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN TRY_CAST(date_posted AS TIMESTAMP) END AS date_posted FROM raw
