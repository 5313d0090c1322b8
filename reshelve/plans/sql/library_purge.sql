-- The library's copies and shelves, and the circulations of those copies.
SELECT 'copies' AS table_name, id AS row_id, id AS copy_id FROM copies WHERE circ_lib = 105
UNION ALL
SELECT 'circulations', x.id, c.id FROM circulations AS x JOIN copies AS c ON c.id = x.target_copy WHERE c.circ_lib = 105
UNION ALL
SELECT 'copy_locations', entry_no, NULL FROM lookups WHERE kind = 'copy_location' AND owning_lib = 105
