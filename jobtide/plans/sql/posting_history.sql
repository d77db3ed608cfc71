WITH rows AS (
  SELECT DISTINCT ON (seq) *, 0 AS source FROM (SELECT id, job_url, title, company, location, job_level, min_amount, max_amount, run_at, seq FROM postings_raw)
  UNION ALL
  SELECT DISTINCT ON (seq) *, 1 AS source FROM (SELECT id, job_url, title, company, location, job_level, min_amount, max_amount, run_at, seq FROM postings_wide)),
clean AS (
  SELECT id, job_url, title, company, location, job_level, run_at, source, seq,
    CASE WHEN min_amount <> 0 AND lower(CAST(min_amount AS VARCHAR)) <> 'nan' THEN min_amount END AS min_amount,
    CASE WHEN max_amount <> 0 AND lower(CAST(max_amount AS VARCHAR)) <> 'nan' THEN max_amount END AS max_amount
  FROM rows),
shown AS (SELECT *, CAST({t: title, c: company, l: location, j: job_level, a: min_amount, b: max_amount} AS VARCHAR) || concat_ws(',',
    title IS NULL, company IS NULL, location IS NULL, job_level IS NULL) AS s FROM clean),
marked AS (SELECT *, CASE WHEN s = lag(s) OVER w THEN 0 ELSE 1 END AS starts FROM shown WINDOW w AS (PARTITION BY id, job_url ORDER BY run_at, source, seq)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY id, job_url ORDER BY run_at, source, seq) AS INT) AS version FROM marked),
versions AS (
  SELECT id, job_url, version, any_value(title) AS title, any_value(company) AS company, any_value(location) AS location,
    any_value(job_level) AS job_level, any_value(min_amount) AS min_amount, any_value(max_amount) AS max_amount,
    min(run_at) AS first_seen, max(run_at) AS last_seen, count(*) AS sightings
  FROM numbered GROUP BY id, job_url, version)
SELECT id, job_url, version, title, company, location, job_level, min_amount, max_amount, first_seen, last_seen,
  lead(first_seen) OVER (PARTITION BY id, job_url ORDER BY version) AS valid_to, sightings
FROM versions
