-- Every file's header fields cleaned into unique snake_case names.
WITH headers AS (
    SELECT file_id, arg_min(line, line_id) AS header
    FROM report_lines WHERE line_no = 1 GROUP BY file_id
),
fields AS (
    SELECT file_id,
           unnest(generate_series(1, len(string_split(h, ',')))) AS position,
           unnest(string_split(h, ',')) AS raw_name
    FROM (SELECT file_id, CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END AS h FROM headers)
),
cleaned AS (
    SELECT file_id, position, raw_name,
           trim(regexp_replace(lower(regexp_replace(strip_accents(replace(replace(raw_name, '%', 'percent'), '#', 'number')),
                                                    '([a-z0-9])([A-Z])', '\1_\2', 'g')),
                               '[^a-z0-9]+', '_', 'g'), '_') AS c
    FROM fields
),
prefixed AS (
    SELECT file_id, position, raw_name,
           CASE WHEN c = '' THEN 'x' WHEN regexp_matches(c, '^[0-9]') THEN 'x' || c ELSE c END AS c
    FROM cleaned
)
SELECT file_id, CAST(position AS INTEGER) AS position, raw_name,
       CASE WHEN row_number() OVER (PARTITION BY file_id, c ORDER BY position) = 1 THEN c
            ELSE c || '_' || CAST(row_number() OVER (PARTITION BY file_id, c ORDER BY position) AS VARCHAR) END AS clean_name
FROM prefixed
