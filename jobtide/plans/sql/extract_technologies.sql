WITH pages AS (SELECT * FROM tag_pages WHERE page BETWEEN 1 AND 2),
stop_page AS (SELECT coalesce(min(page), 3) AS s FROM pages WHERE items IS NULL),
tag_items AS (SELECT page, UNNEST(range(1, len(items) + 1)) AS position, UNNEST(items) AS item
              FROM pages, stop_page WHERE page < stop_page.s),
terms AS (SELECT item.name AS term FROM tag_items WHERE item.name IS NOT NULL UNION SELECT 'go' UNION SELECT 'r'),
unblocked AS (SELECT term FROM terms WHERE term NOT IN ('performance', 'testing', 'security', 'string', 'array', 'list', 'function', 'object', 'api', 'rest', 'json', 'documentation', 'deployment', 'automation', 'clean', 'move', 'code', 'work', 'linux', 'windows', 'ios', 'android', 'version-control', 'facebook', 'join', 'variables', 'validation')),
dict AS (SELECT term, length(term) <= 2 AS case_sensitive FROM unblocked
         WHERE term IN ('go', 'r') OR lower(term) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
toks AS (SELECT master_seq AS k, UNNEST(regexp_extract_all(description, '(?i:\.net\b)|[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*[+#]*')) AS tok FROM master_postings),
hits AS (SELECT k, lower(tok) AS t FROM toks JOIN dict
         ON (dict.case_sensitive AND toks.tok = dict.term) OR (NOT dict.case_sensitive AND lower(toks.tok) = dict.term)),
tech AS (SELECT k, list_sort(list(DISTINCT t)) AS technologies FROM hits GROUP BY k),
tagged AS (SELECT m.* EXCLUDE (description), tech.technologies FROM master_postings m
           LEFT JOIN tech ON tech.k = m.master_seq)
SELECT master_seq, technologies FROM tagged
