-- Per arrived file: header checks and counts of data and rejected lines.
WITH headers AS (
    SELECT file_id, arg_min(line, line_id) AS header
    FROM report_lines WHERE line_no = 1 GROUP BY file_id
),
files AS (
    SELECT f.file_id, f.file_name, f.received_at, h.header,
           list_transform(
               string_split(CASE WHEN starts_with(h.header, chr(65279)) THEN substr(h.header, 2) ELSE h.header END, ','),
               lambda n: lower(trim(n))) AS names
    FROM (SELECT file_id, min(file_name) AS file_name, min(received_at) AS received_at
          FROM report_lines GROUP BY file_id) f
    LEFT JOIN headers h ON f.file_id = h.file_id
),
checked AS (
    SELECT *, coalesce(list_sort(names) = ['city', 'county', 'district', 'enroll', 'index', 'lat', 'lng', 'mmr',
                                           'name', 'overall', 'state', 'type', 'xmed', 'xper', 'xrel', 'year'], false) AS header_ok
    FROM files
),
data AS (
    SELECT l.*, string_split(l.line, '"') AS parts,
           (length(l.line) - length(replace(l.line, '"', ''))) % 2 = 0 AS balanced
    FROM report_lines l WHERE l.line_no >= 2 AND trim(l.line) <> ''
),
split AS (
    SELECT d.*, c.header_ok, c.names,
           1 + list_sum(list_transform(d.parts, lambda p, i:
                 CASE WHEN i % 2 = 1 THEN length(p) - length(replace(p, ',', '')) ELSE 0 END)) AS n_fields
    FROM data d LEFT JOIN checked c ON d.file_id = c.file_id
),
classified AS (
    SELECT *, CASE WHEN NOT coalesce(header_ok, false) THEN 'bad_header'
                   WHEN NOT balanced OR n_fields <> 16 THEN 'malformed' END AS reason
    FROM split
),
counts AS (SELECT file_id, count(*) AS n_data_lines, count(reason) AS n_rejected FROM classified GROUP BY file_id)
SELECT c.file_id, c.file_name, c.received_at, c.header, starts_with(c.header, chr(65279)) AS has_bom, c.header_ok,
       c.header_ok AND c.names <> ['index', 'state', 'year', 'name', 'type', 'city', 'county', 'district',
                                   'enroll', 'mmr', 'overall', 'xrel', 'xmed', 'xper', 'lat', 'lng'] AS reordered,
       c.header_ok AND list_bool_or(list_transform(
           string_split(CASE WHEN starts_with(c.header, chr(65279)) THEN substr(c.header, 2) ELSE c.header END, ','),
           lambda n: trim(n) <> lower(trim(n)))) AS title_case,
       CAST(coalesce(n.n_data_lines, 0) AS BIGINT) AS n_data_lines,
       CAST(coalesce(n.n_rejected, 0) AS BIGINT) AS n_rejected
FROM checked c LEFT JOIN counts n ON c.file_id = n.file_id
