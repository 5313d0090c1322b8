-- The distinct members of each group that exist and are not deleted.
SELECT DISTINCT m.metarecord, r.id AS source, r.quality
FROM (SELECT id AS metarecord, unnest(sources) AS source FROM metarecords) AS m
JOIN record_entries AS r ON r.id = m.source
WHERE NOT r.deleted
