-- The worksheet keys that several entries share.
SELECT kind, if(kind IN ('location_map', 'circ_modifier'), upper(name), name) AS lookup_key, count(*) AS n_entries,
       min(entry_no) AS first_entry, count(DISTINCT (mapped_to, shelf, profile_id)) > 1 AS conflicting
FROM lookups
WHERE kind IN ('location_map', 'circ_modifier', 'profile_map', 'profile') AND name IS NOT NULL
GROUP BY ALL
HAVING n_entries > 1
