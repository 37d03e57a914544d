-- Per file name: arrivals, the latest arrival and its number of lines.
WITH arrivals AS (
    SELECT file_name, file_id, min(received_at) AS received_at, count(*) AS n_lines
    FROM report_lines GROUP BY file_name, file_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS rn
    FROM arrivals
)
SELECT file_name, CAST(count(*) AS BIGINT) AS n_arrivals,
       max(CASE WHEN rn = 1 THEN file_id END) AS latest_file_id,
       max(CASE WHEN rn = 1 THEN received_at END) AS latest_received_at,
       min(received_at) AS first_received_at,
       CAST(max(CASE WHEN rn = 1 THEN n_lines END) AS BIGINT) AS latest_n_lines
FROM ranked GROUP BY file_name
