-- Each legacy location with the name it is merged into, and the holdings under either name.
WITH names AS (
    SELECT upper(trim(l_location, ' ')) AS old_location, count(*) AS n_rows
    FROM holdings WHERE l_location IS NOT NULL GROUP BY ALL
), merged AS (
    SELECT old_location,
           old_location.replace('FIRST READERS SUN LABEL', 'FIRST READERS')
                       .replace('FIRST READERS MOON LABEL', 'FIRST READERS')
                       .replace('FIRST READERS STAR LABEL', 'FIRST READERS')
                       .replace('LIFE STORIES (TEEN)', 'LIFE STORIES') AS new_location,
           n_rows
    FROM names
)
SELECT *, (sum(n_rows) OVER (PARTITION BY new_location))::BIGINT AS n_merged FROM merged
