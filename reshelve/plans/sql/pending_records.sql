-- The live, fingerprinted records that are in no group.
SELECT id, fingerprint, quality
FROM record_entries ANTI JOIN (SELECT unnest(sources) AS id FROM metarecords) USING (id)
WHERE NOT deleted AND fingerprint IS NOT NULL
