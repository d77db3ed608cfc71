SELECT company, count(*) AS offers FROM master_postings WHERE company IS NOT NULL GROUP BY company
