-- The checkouts of each UTC day, and those on the library's copies.
SELECT timezone('UTC', x.xact_start)::DATE AS day, count(*) AS n_checkouts,
       count(*) FILTER (c.circ_lib = 105) AS n_at_risk,
       count(*) FILTER (c.circ_lib = 105 AND x.checkin_time IS NULL) AS n_open_at_risk
FROM circulations AS x LEFT JOIN copies AS c ON c.id = x.target_copy
WHERE x.xact_start IS NOT NULL
GROUP BY ALL
