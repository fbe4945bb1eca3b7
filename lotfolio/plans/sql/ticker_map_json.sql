WITH objects AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN file_text END AS body
    FROM mapping_files
    WHERE ends_with(file_name, '.json')
)
SELECT entry.key AS asset, entry.value ->> '$' AS ticker, file_id
FROM objects, json_each(body) entry
WHERE json_type(body) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY file_id DESC, entry.id DESC) = 1
