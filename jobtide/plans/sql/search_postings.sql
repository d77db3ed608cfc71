WITH grid(search_no, term, location, is_remote) AS (VALUES
    (1, 'Data Engineer', 'Málaga', false),
    (2, 'Data Analyst', 'Málaga', false),
    (3, 'Python Developer', 'Málaga', false),
    (4, 'Backend Engineer', 'Málaga', false),
    (5, 'Software Developer', 'Málaga', false),
    (6, 'IA Engineer', 'Málaga', false),
    (7, 'Data Engineer', 'Granada', false),
    (8, 'Data Analyst', 'Granada', false),
    (9, 'Python Developer', 'Granada', false),
    (10, 'Backend Engineer', 'Granada', false),
    (11, 'Software Developer', 'Granada', false),
    (12, 'IA Engineer', 'Granada', false),
    (13, 'Data Engineer', 'Sevilla', false),
    (14, 'Data Analyst', 'Sevilla', false),
    (15, 'Python Developer', 'Sevilla', false),
    (16, 'Backend Engineer', 'Sevilla', false),
    (17, 'Software Developer', 'Sevilla', false),
    (18, 'IA Engineer', 'Sevilla', false),
    (19, 'Data Engineer', 'Madrid', false),
    (20, 'Data Analyst', 'Madrid', false),
    (21, 'Python Developer', 'Madrid', false),
    (22, 'Backend Engineer', 'Madrid', false),
    (23, 'Software Developer', 'Madrid', false),
    (24, 'IA Engineer', 'Madrid', false),
    (25, 'Data Engineer', 'Barcelona', false),
    (26, 'Data Analyst', 'Barcelona', false),
    (27, 'Python Developer', 'Barcelona', false),
    (28, 'Backend Engineer', 'Barcelona', false),
    (29, 'Software Developer', 'Barcelona', false),
    (30, 'IA Engineer', 'Barcelona', false),
    (31, 'Data Engineer', 'Spain', true),
    (32, 'Data Analyst', 'Spain', true),
    (33, 'Python Developer', 'Spain', true),
    (34, 'Backend Engineer', 'Spain', true),
    (35, 'Software Developer', 'Spain', true),
    (36, 'IA Engineer', 'Spain', true)),
sites(site) AS (VALUES ('linkedin'), ('indeed'), ('glassdoor')),
board AS (SELECT * FROM postings_raw WHERE run_at <= TIMESTAMP '2026-03-02 05:01:00' AND job_url IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY run_at, seq) = 1),
fresh AS (SELECT *, CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN TRY_CAST(date_posted AS TIMESTAMP) END AS posted FROM board),
hits AS (SELECT g.search_no, s.site, f.job_url, f.posted, f.run_at, f.seq FROM fresh f, grid g, sites s
         WHERE f.site = s.site AND contains(lower(f.title), lower(g.term))
           AND CASE WHEN g.is_remote THEN coalesce(f.is_remote, false) ELSE coalesce(contains(lower(f.location), lower(g.location)), false) END
           AND f.posted >= TIMESTAMP '2026-03-01 05:01:00' AND f.posted <= TIMESTAMP '2026-03-02 05:01:00')
SELECT search_no, site, CAST(row_number() OVER (PARTITION BY search_no, site ORDER BY posted DESC, run_at, seq) AS INTEGER) AS rank, job_url
FROM hits QUALIFY rank <= 40
