SELECT job_level, count(*) AS offers FROM master_postings WHERE job_level IS NOT NULL GROUP BY job_level
