-- The foreign keys of the target that have no parent.
WITH links (reference, row_id, missing_id, parent) AS (
    SELECT 'copies.call_number', id, nullif(call_number, -1), 'call number' FROM copies
    UNION SELECT 'copies.location', id, location, 'shelf' FROM copies
    UNION SELECT 'call_numbers.record', id, record, 'record' FROM call_numbers
    UNION SELECT 'metarecords.master_record', id, master_record, 'record' FROM metarecords
    UNION SELECT 'metarecords.sources', id, unnest(sources), 'record' FROM metarecords
    UNION SELECT 'circulations.target_copy', id, target_copy, 'copy' FROM circulations
    UNION SELECT 'circulations.usr', id, usr, 'user' FROM circulations
    UNION SELECT 'accounts.profile', id, profile, 'profile' FROM accounts
    UNION SELECT 'accounts.card', id, card, 'card of ' || id FROM accounts
    UNION SELECT 'accounts.mailing_address', id, mailing_address, 'address of ' || id FROM accounts
    UNION SELECT 'accounts.billing_address', id, billing_address, 'address of ' || id FROM accounts
), parents (parent, missing_id) AS (
    SELECT 'call number', id FROM call_numbers
    UNION SELECT 'shelf', location_id FROM lookups WHERE kind = 'copy_location'
    UNION SELECT 'record', id FROM record_entries
    UNION SELECT 'copy', id FROM copies
    UNION SELECT 'user', id FROM accounts
    UNION SELECT 'profile', profile_id FROM lookups WHERE kind = 'profile'
    UNION SELECT 'card of ' || id, unnest([c.id FOR c IN cards]) FROM accounts
    UNION SELECT 'address of ' || id, unnest([a.id FOR a IN addresses]) FROM accounts
)
SELECT reference, row_id, missing_id
FROM links ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
