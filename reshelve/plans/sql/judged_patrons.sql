-- Each distinct patron row with its profile, its clean phone number and the first screen that refuses it.
WITH recoded AS (
    SELECT p.*, if(m.entry_no IS NULL, p.l_profile, m.mapped_to) AS profile_name
    FROM patrons AS p LEFT JOIN (FROM lookups WHERE kind = 'profile_map') AS m ON m.name = p.l_profile
    QUALIFY row_number() OVER (PARTITION BY p.row_no ORDER BY m.entry_no) = 1
), profiled AS (
    SELECT p.*, f.entry_no IS NOT NULL AS has_profile, coalesce(f.profile_id, 14) AS profile
    FROM recoded AS p LEFT JOIN (FROM lookups WHERE kind = 'profile') AS f ON f.name = p.profile_name
    QUALIFY row_number() OVER (PARTITION BY p.row_no ORDER BY f.entry_no) = 1
)
SELECT *, patron_id::VARCHAR AS usrname, regexp_replace(phone, '[^0-9-]', '', 'g') AS day_phone,
       count(*) OVER versions AS n_versions, row_no = max(row_no) OVER versions AS is_newest,
       CASE WHEN patron_id IS NULL THEN 'no_id'
            WHEN count(*) OVER versions > 1 THEN 'repeated_id'
            WHEN patron_id::VARCHAR IN (SELECT a.usrname FROM accounts AS a) THEN 'taken'
            ELSE 'loaded' END AS outcome
FROM profiled
WINDOW versions AS (PARTITION BY patron_id)
