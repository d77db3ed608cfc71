WITH m AS (SELECT master_seq, CASE WHEN company IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company END AS company FROM master_postings),
counts AS (SELECT company, count(*) AS n FROM m WHERE company IS NOT NULL GROUP BY company),
q AS (SELECT quantile_cont(n, 0.025) AS lo_quantile, quantile_cont(n, 0.975) AS hi_quantile FROM counts),
th AS (SELECT lo_quantile, hi_quantile, CAST(floor(round(lo_quantile, 9)) AS INTEGER) AS lo,
              CAST(floor(round(hi_quantile, 9)) AS INTEGER) AS hi FROM q)
SELECT * FROM th
