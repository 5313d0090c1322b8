-- The memberships that grouping adds, in existing groups and in new ones.
-- Uses: pending_records
WITH masters AS (
    FROM pending_records ANTI JOIN metarecords USING (fingerprint)
    QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY quality DESC NULLS FIRST, id) = 1
), all_groups AS (
    SELECT id, fingerprint, master_record, false AS is_new FROM metarecords
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM metarecords) + row_number() OVER (ORDER BY fingerprint),
           fingerprint, id, true
    FROM masters
)
SELECT g.id AS metarecord, p.id AS source, fingerprint, g.master_record, g.is_new
FROM pending_records AS p JOIN all_groups AS g USING (fingerprint)
