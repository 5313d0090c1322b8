-- The rows that publishing the staged items removes from, adds to and flags in each table.
-- Uses: library_purge, item_migration
WITH counted (table_name, n_before, n_added, n_flagged) AS (
    SELECT 'circulations', count(*), 0, 0 FROM circulations
    UNION ALL
    SELECT 'copies', count(*), (SELECT count(*) FROM item_migration), 0 FROM copies
    UNION ALL
    SELECT 'copy_locations', count(*), (SELECT count(*) FROM staged_shelf_ids), 0
    FROM lookups WHERE kind = 'copy_location'
    UNION ALL
    SELECT 'call_numbers', count(*), (SELECT count(*) FROM call_numbers_build), 0 FROM call_numbers
    UNION ALL
    SELECT 'record_entries', count(*), 0, count(*) FILTER (NOT deleted AND id IN (SELECT sub_id FROM record_merges))
    FROM record_entries
)
SELECT table_name, n_before, count(row_id) AS n_removed, n_added, n_flagged,
       n_before - count(row_id) + n_added AS n_after
FROM counted LEFT JOIN library_purge USING (table_name)
GROUP BY table_name, n_before, n_added, n_flagged
