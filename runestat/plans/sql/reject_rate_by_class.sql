-- Per class: records, bad levels, records without a powerstat block, bad-level percentage.
WITH flags AS (
    SELECT classname,
           level IS NULL OR NOT (regexp_matches(level, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(level, ' ') AS INTEGER) IS NOT NULL) AS bad,
           NOT regexp_matches(regexp_replace(descriptionRaw, '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', ' ', 'g'),
               '(?s)(?i:<p)(?:[ \t\r\n\f][^>]*?)?[ \t\r\n\f](?i:class)[ \t\r\n\f]*=[ \t\r\n\f]*(?:"(?:[^"]*?[ \t\r\n\f])?powerstat(?:[ \t\r\n\f][^"]*)?"|''(?:[^'']*?[ \t\r\n\f])?powerstat(?:[ \t\r\n\f][^'']*)?'')[^>]*?>.*?(?i:</p[ \t\r\n\f]*>)') AS no_block
    FROM records
)
SELECT classname, CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_level,
       CAST(count(*) FILTER (WHERE no_block) AS BIGINT) AS no_block,
       count(*) FILTER (WHERE bad) * 100.0 / count(*) AS bad_level_pct
FROM flags GROUP BY classname
