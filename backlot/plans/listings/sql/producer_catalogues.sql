WITH lists AS (
    SELECT producerno, list({title: title, year: year} ORDER BY year, title) AS movies FROM movie GROUP BY ALL
)
SELECT certno, name, coalesce(movies, []) AS movies FROM movieexec LEFT JOIN lists ON producerno = certno
