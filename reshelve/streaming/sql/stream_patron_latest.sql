-- Each patron's newest version once the whole feed has arrived.
-- Uses: judged_patrons
SELECT patron_id, row_no, last_name, first_name, email, day_phone, profile, n_versions
FROM judged_patrons
WHERE is_newest AND patron_id IS NOT NULL
