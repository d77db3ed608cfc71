WITH f AS (SELECT site, min(master_seq) AS first FROM master_postings WHERE site IS NOT NULL GROUP BY site),
c AS (SELECT site, row_number() OVER (ORDER BY first, site) - 1 AS code FROM f)
SELECT m.master_seq, CAST(coalesce(c.code, -1) AS INTEGER) AS site_code FROM master_postings m LEFT JOIN c USING (site)
