-- The new user, card and address of each patron who can be loaded.
-- Uses: judged_patrons
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY patron_id) AS place,
           (SELECT coalesce(max(id), 0) FROM accounts) AS last_user,
           (SELECT coalesce(max(greatest(card, list_max([c.id FOR c IN cards]))), 0) FROM accounts) AS last_card,
           (SELECT coalesce(max(greatest(mailing_address, billing_address, list_max([a.id FOR a IN addresses]))), 0)
            FROM accounts) AS last_address
    FROM judged_patrons WHERE outcome = 'loaded'
)
SELECT usrname, last_user + place AS id, profile, usrname AS barcode, usrname AS ident_value, usrname AS passwd,
       first_name AS first_given_name, last_name AS family_name, email, day_phone, 105 AS home_ou, 3 AS ident_type,
       0 AS claims_returned_count, 2 AS net_access_level, street1, street2, city, province AS state, country,
       postal_code AS post_code, last_card + place AS card, last_address + place AS mailing_address,
       last_address + place AS billing_address
FROM numbered
