-- Records set aside by extraction: bad level first, then missing class.
SELECT id, level, CASE WHEN level IS NULL OR NOT (regexp_matches(level, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL) THEN 'bad_level' ELSE 'no_class' END AS reason
FROM records
WHERE level IS NULL OR NOT (regexp_matches(level, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL) OR classname IS NULL
