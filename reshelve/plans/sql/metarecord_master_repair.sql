-- What becomes of each group and its master when merged records are retired.
-- Uses: live_members
WITH judged AS (
    SELECT g.id, g.master_record, count(source) AS n_members, bool_or(source = g.master_record) AS stays,
           first(source ORDER BY quality DESC NULLS FIRST, source) AS best
    FROM metarecords AS g
    LEFT JOIN (FROM live_members ANTI JOIN record_merges ON sub_id = source) ON metarecord = g.id
    GROUP BY g.id, g.master_record
)
SELECT id, CASE WHEN n_members = 0 THEN 'drop' WHEN stays THEN 'keep' ELSE 'reelect' END AS action,
       if(stays, master_record, best) AS master_record, n_members
FROM judged
