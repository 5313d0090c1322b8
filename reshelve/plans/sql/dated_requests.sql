-- Each checkout request with its two dates, null where they are not valid.
-- Uses: loan_migration
SELECT * EXCLUDE (days), days[1] AS lent_on, days[2] AS due_on
FROM (
    SELECT *, [
        CASE WHEN regexp_matches(day, '^0000|/0000$') THEN NULL
             WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
             WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
             WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y') END::DATE
        FOR day IN [trim(checkout_time, ' '), trim(due_date, ' ')]
    ] AS days
    FROM loan_migration
)
