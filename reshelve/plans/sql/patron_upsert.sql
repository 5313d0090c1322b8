-- Every user after the newest version of each patron is merged in.
-- Uses: judged_patrons
WITH compared AS (
    SELECT usrname, a.id, a.home_ou, [a.first_given_name, a.family_name, a.email, a.day_phone] AS stored,
           [p.first_name, p.last_name, p.email, p.day_phone] AS exported,
           CASE WHEN a.id IS NULL THEN 'insert'
                WHEN p.row_no IS NULL THEN 'untouched'
                WHEN a.home_ou IS DISTINCT FROM 105 THEN 'conflict'
                WHEN stored IS DISTINCT FROM exported THEN 'update'
                ELSE 'same' END AS action,
           if(action IN ('insert', 'update'), exported, stored) AS merged
    FROM accounts AS a FULL JOIN (FROM judged_patrons WHERE is_newest AND patron_id IS NOT NULL) AS p USING (usrname)
)
SELECT usrname, action, id AS account_id, if(id IS NULL, 105, home_ou) AS home_ou, merged[1] AS first_given_name,
       merged[2] AS family_name, merged[3] AS email, merged[4] AS day_phone
FROM compared
