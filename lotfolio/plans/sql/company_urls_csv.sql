-- uses: white_space
WITH files AS (
    SELECT file_id, [line FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
                     IF line <> ''] AS lines
    FROM mapping_files
    WHERE ends_with(file_name, '.csv')
),
records AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_number,
           regexp_extract_all(unnest(lines) || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS fields
    FROM files
),
accepted AS (
    SELECT file_id FROM records GROUP BY file_id HAVING arg_min(len(fields), line_number) = 2 AND max(len(fields)) = 2
),
cleaned AS (
    SELECT file_id, line_number,
           [nullif(trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), characters), '')
            FOR field IN fields] AS cells
    FROM records SEMI JOIN accepted USING (file_id), white_space
    WHERE line_number > 1
)
SELECT cells[1] AS company, cells[2] AS url, file_id
FROM cleaned
WHERE company IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company ORDER BY file_id DESC, line_number DESC) = 1
