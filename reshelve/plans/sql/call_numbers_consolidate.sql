-- The call numbers that move to a surviving record or are folded into an older, equal one.
-- Uses: merge_chains_resolve
WITH moved AS (
    SELECT n.id, n.label, n.owning_lib, n.record AS old_record, coalesce(r.id, n.record) AS record
    FROM call_numbers AS n
    LEFT JOIN merge_chains_resolve AS m ON m.sub_id = n.record
    LEFT JOIN (FROM record_entries WHERE NOT deleted) AS r ON r.id = m.final_id
), judged AS (
    SELECT n.id, n.old_record, n.record, coalesce(min(same.id), n.id) AS kept_id
    FROM moved AS n
    LEFT JOIN moved AS same ON same.label = n.label AND same.record = n.record AND same.owning_lib = n.owning_lib
    GROUP BY n.id, n.old_record, n.record
)
SELECT id, if(id <> kept_id, 'folded', 'moved') AS action, old_record, record, kept_id
FROM judged
WHERE id <> kept_id OR record <> old_record
