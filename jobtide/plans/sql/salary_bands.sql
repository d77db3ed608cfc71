WITH pages AS (SELECT * FROM tag_pages WHERE page BETWEEN 1 AND 2),
stop_page AS (SELECT coalesce(min(page), 3) AS s FROM pages WHERE items IS NULL),
tag_items AS (SELECT page, UNNEST(range(1, len(items) + 1)) AS position, UNNEST(items) AS item
              FROM pages, stop_page WHERE page < stop_page.s),
terms AS (SELECT item.name AS term FROM tag_items WHERE item.name IS NOT NULL UNION SELECT 'go' UNION SELECT 'r'),
unblocked AS (SELECT term FROM terms WHERE term NOT IN ('performance', 'testing', 'security', 'string', 'array', 'list', 'function', 'object', 'api', 'rest', 'json', 'documentation', 'deployment', 'automation', 'clean', 'move', 'code', 'work', 'linux', 'windows', 'ios', 'android', 'version-control', 'facebook', 'join', 'variables', 'validation')),
dict AS (SELECT term, length(term) <= 2 AS case_sensitive FROM unblocked
         WHERE term IN ('go', 'r') OR lower(term) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
first_rows AS (SELECT * FROM postings_wide QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY seq) = 1),
amounts AS (SELECT seq, job_level, description, interval AS period,
    CASE WHEN min_amount = 0 OR lower(CAST(min_amount AS VARCHAR)) = 'nan' THEN NULL ELSE min_amount END AS low,
    CASE WHEN max_amount = 0 OR lower(CAST(max_amount AS VARCHAR)) = 'nan' THEN NULL ELSE max_amount END AS high
  FROM first_rows WHERE currency = 'EUR'),
paid AS (SELECT seq, job_level, description, (CASE WHEN high >= low THEN (low + high) / 2 ELSE low END) * CASE period
    WHEN 'yearly' THEN 1 WHEN 'monthly' THEN 12 WHEN 'weekly' THEN 52 WHEN 'daily' THEN 260 WHEN 'hourly' THEN 2080 END AS pay
  FROM amounts),
toks AS (SELECT seq AS k, UNNEST(regexp_extract_all(description, '(?i:\.net\b)|[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*[+#]*')) AS tok FROM paid),
hits AS (SELECT DISTINCT k, lower(tok) AS technology FROM toks JOIN dict
         ON (dict.case_sensitive AND toks.tok = dict.term) OR (NOT dict.case_sensitive AND lower(toks.tok) = dict.term))
SELECT technology, job_level, count(*) AS offers, quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS median,
  quantile_cont(pay, 0.75) AS p75
FROM hits JOIN paid ON seq = k WHERE pay IS NOT NULL GROUP BY technology, job_level
