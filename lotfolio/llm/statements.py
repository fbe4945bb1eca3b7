"""DuckDB SQL reference implementation of the line rules' text statistics, used by the tests."""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_key, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_key, unnest(range(1, len(words) - 1)) AS place,
        unnest(words[1:-3]) AS first_word, unnest(words[2:-2]) AS second_word, unnest(words[3:]) AS third_word
    FROM split WHERE len(words) >= 3
),
repeats AS (
    SELECT row_key, place FROM windows
    QUALIFY count(*) OVER (PARTITION BY row_key, first_word, second_word, third_word) > 1
),
covered AS (
    SELECT row_key, count(DISTINCT word) AS n_covered
    FROM (SELECT row_key, unnest([place, place + 1, place + 2]) AS word FROM repeats) GROUP BY row_key
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_key)
"""
