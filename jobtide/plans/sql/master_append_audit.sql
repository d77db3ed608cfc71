WITH offered AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, id, job_url ORDER BY seq) = 1),
firsts AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY run_at, seq) = 1),
ins AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM master_postings m
        WHERE m.id IS NOT DISTINCT FROM f.id AND m.job_url IS NOT DISTINCT FROM f.job_url)),
r AS (SELECT run_at, count(*) AS rows FROM postings_raw GROUP BY run_at),
o AS (SELECT run_at, count(*) AS offered FROM offered GROUP BY run_at),
i AS (SELECT run_at, count(*) AS inserted FROM ins GROUP BY run_at)
SELECT r.run_at, rows, coalesce(offered, 0) AS offered, coalesce(inserted, 0) AS inserted
FROM r LEFT JOIN o USING (run_at) LEFT JOIN i USING (run_at)
