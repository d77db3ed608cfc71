SELECT search_query, count(*) AS rows, count(*) FILTER (WHERE is_remote) AS remote,
  count(*) FILTER (WHERE is_remote IS NULL) AS unknown,
  CASE WHEN count(*) - count(*) FILTER (WHERE is_remote IS NULL) > 0
       THEN count(*) FILTER (WHERE is_remote) / (count(*) - count(*) FILTER (WHERE is_remote IS NULL)) END AS share
FROM master_postings GROUP BY search_query
