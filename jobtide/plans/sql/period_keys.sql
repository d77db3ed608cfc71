SELECT DISTINCT run_at, strftime(run_at, '%d-%m-%Y') AS day_key, strftime(run_at, '%H-%M') AS time_key,
  strftime(run_at, '%m-%Y') AS month_key, strftime(date_trunc('month', run_at) - INTERVAL 1 MONTH, '%m-%Y') AS final_month_key
FROM postings_raw
