-- The target's library cards with their users.
SELECT id AS usr, unnest([c.barcode FOR c IN cards]) AS card_number FROM accounts
