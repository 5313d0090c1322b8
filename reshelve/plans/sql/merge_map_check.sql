-- The first fault of each distinct pair in the merge map.
SELECT lead_id, sub_id, n_rows,
       CASE WHEN lead_id IS NULL OR sub_id IS NULL THEN 'incomplete'
            WHEN lead_id = sub_id THEN 'self'
            WHEN lead_id NOT IN (SELECT id FROM record_entries)
                 OR sub_id NOT IN (SELECT id FROM record_entries) THEN 'unknown'
            WHEN EXISTS (FROM record_merges AS o WHERE o.sub_id = p.sub_id AND o.lead_id <> p.lead_id) THEN 'conflict'
            WHEN lead_id IN (SELECT sub_id FROM record_merges) THEN 'chained'
            WHEN lead_id IN (SELECT id FROM record_entries WHERE deleted) THEN 'dead_lead'
            ELSE 'ok' END AS status
FROM (SELECT lead_id, sub_id, count(*) AS n_rows FROM record_merges GROUP BY ALL) AS p
