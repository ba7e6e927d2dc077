SELECT date_trunc('hour', submitted_at AT TIME ZONE 'UTC') AS hour_start,
       CASE submit WHEN '삽입' THEN 'insert' WHEN '갱신' THEN 'update' WHEN '검색' THEN 'search'
                   WHEN 'delete' THEN 'delete' ELSE 'other' END AS action,
       count(*) AS form_cnt, coalesce(sum(len(mv)), 0)::BIGINT AS key_cnt,
       count(*) FILTER (NOT regexp_full_match(year, '[0-9]{0,9}') OR NOT regexp_full_match(length, '[0-9]{0,9}'))
           AS malformed_cnt
FROM movie_forms
WHERE submitted_at IS NOT NULL
GROUP BY ALL
