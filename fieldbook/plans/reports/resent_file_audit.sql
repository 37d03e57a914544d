-- File names that arrived more than once, and how many line numbers changed between arrivals.
WITH arrivals AS (
    SELECT file_name, count(DISTINCT file_id) AS n_arrivals,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM report_lines GROUP BY file_name HAVING count(DISTINCT file_id) > 1
),
seen AS (
    SELECT l.file_name, l.line_no, l.line, count(DISTINCT l.file_id) AS n_in
    FROM report_lines l JOIN arrivals a ON l.file_name = a.file_name
    GROUP BY l.file_name, l.line_no, l.line
),
per_line AS (
    SELECT s.file_name, s.line_no, bool_and(s.n_in = a.n_arrivals) AS same
    FROM seen s JOIN arrivals a ON s.file_name = a.file_name
    GROUP BY s.file_name, s.line_no
),
changed AS (SELECT file_name, count_if(NOT same) AS n_changed FROM per_line GROUP BY file_name)
SELECT a.file_name, CAST(a.n_arrivals AS BIGINT) AS n_arrivals, a.first_received_at, a.last_received_at,
       coalesce(c.n_changed, 0) = 0 AS same_content, CAST(coalesce(c.n_changed, 0) AS BIGINT) AS n_changed_lines
FROM arrivals a LEFT JOIN changed c ON a.file_name = c.file_name
