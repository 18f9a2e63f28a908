-- All white space characters of Unicode.
SELECT string_agg(chr(point::INTEGER), '') FROM range(1, 12289) points(point)
WHERE point BETWEEN 9 AND 13 OR point = 133 OR regexp_full_match(chr(point::INTEGER), '\pZ')
