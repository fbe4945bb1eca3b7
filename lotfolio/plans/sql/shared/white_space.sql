SELECT string_agg(chr(code::INTEGER), '') AS characters
FROM range(1, 12289) codes(code)
WHERE code BETWEEN 9 AND 13 OR code = 133 OR regexp_matches(chr(code::INTEGER), '\pZ')
