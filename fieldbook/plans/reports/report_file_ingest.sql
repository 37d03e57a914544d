-- Typed school records of every accepted data line, fields matched to the header by name.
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
fielded AS (
    SELECT *,
           -- commas inside quotes become a placeholder, then the line splits on the remaining commas
           list_transform(
               string_split(array_to_string(list_transform(parts, lambda p, i:
                   CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(57344)) ELSE p END), '"'), ','),
               lambda f: replace(f, chr(57344), ',')) AS raw_fields
    FROM classified WHERE reason IS NULL
),
unquoted AS (
    SELECT *,
           list_transform(raw_fields, lambda f:
               CASE WHEN trim(array_to_string(list_transform(string_split(f, '"'), lambda p, j:
                        CASE WHEN j % 2 = 1 AND p = '' AND j > 1 AND j < len(string_split(f, '"')) THEN '"' ELSE p END), ''))
                         IN ('', 'NA') THEN NULL
                    ELSE trim(array_to_string(list_transform(string_split(f, '"'), lambda p, j:
                        CASE WHEN j % 2 = 1 AND p = '' AND j > 1 AND j < len(string_split(f, '"')) THEN '"' ELSE p END), '')) END
           ) AS fields
    FROM fielded
),
records AS (
    SELECT line_id, file_id, file_name, received_at, line_no,
           CASE WHEN regexp_full_match(fields[list_position(names, 'index')], '[+-]?\d+') THEN TRY_CAST(fields[list_position(names, 'index')] AS BIGINT) END AS school_index,
           fields[list_position(names, 'state')] AS state,
           fields[list_position(names, 'year')] AS school_year,
           fields[list_position(names, 'name')] AS name,
           fields[list_position(names, 'type')] AS type,
           fields[list_position(names, 'city')] AS city,
           fields[list_position(names, 'county')] AS county,
           fields[list_position(names, 'district')] AS district,
           CASE WHEN regexp_full_match(fields[list_position(names, 'enroll')], '[+-]?\d+') THEN TRY_CAST(fields[list_position(names, 'enroll')] AS BIGINT) END AS enroll,
           CASE WHEN regexp_full_match(fields[list_position(names, 'mmr')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[list_position(names, 'mmr')] AS DOUBLE) END AS mmr,
           CASE WHEN regexp_full_match(fields[list_position(names, 'overall')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[list_position(names, 'overall')] AS DOUBLE) END AS overall,
           fields[list_position(names, 'xrel')] AS xrel,
           CASE WHEN regexp_full_match(fields[list_position(names, 'xmed')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[list_position(names, 'xmed')] AS DOUBLE) END AS xmed,
           CASE WHEN regexp_full_match(fields[list_position(names, 'xper')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[list_position(names, 'xper')] AS DOUBLE) END AS xper,
           CASE WHEN regexp_full_match(fields[list_position(names, 'lat')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[list_position(names, 'lat')] AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(fields[list_position(names, 'lng')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[list_position(names, 'lng')] AS DOUBLE) END AS lng
    FROM unquoted
)
SELECT * FROM records
