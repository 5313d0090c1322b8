-- Each record's deleted flag once the subs of the merge map are retired.
SELECT id, deleted OR is_sub AS deleted, is_sub AND NOT r.deleted AS changed
FROM (SELECT id, deleted, EXISTS (FROM record_merges WHERE sub_id = id) AS is_sub FROM record_entries) AS r
