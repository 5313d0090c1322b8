-- Each user's pointers once they name the newest card and address.
WITH repointed AS (
    SELECT id, [card, mailing_address, billing_address] AS earlier,
           [coalesce(list_max([c.id FOR c IN cards]), card),
            coalesce(list_max([a.id FOR a IN addresses]), mailing_address),
            coalesce(list_max([a.id FOR a IN addresses]), billing_address)] AS later
    FROM accounts
)
SELECT id, later[1] AS card, later[2] AS mailing_address, later[3] AS billing_address,
       later IS DISTINCT FROM earlier AS changed
FROM repointed
