-- Each incoming record's verdict and, if it can be loaded, its cleaned fields as text.
WITH tidy AS (
    SELECT rec_no, leader,
           [c FOR c IN coalesce(controlfields, []) IF trim(c.value, ' ') <> ''] AS control,
           [{tag: d.tag, indicators: coalesce(d.ind1, ' ') || coalesce(d.ind2, ' '),
             parts: ['$' || s.code || s.value FOR s IN d.subfields IF s.code IS NOT NULL AND trim(s.value, ' ') <> '']}
            FOR d IN coalesce(datafields, [])] AS all_fields
    FROM incoming_records
), kept AS (
    SELECT *, [d FOR d IN all_fields IF len(d.parts) > 0] AS fields FROM tidy
), printed AS (
    SELECT *, [c.tag FOR c IN control] || [d.tag FOR d IN fields] AS tags,
           array_to_string([c.tag || ' ' || c.value FOR c IN control]
                           || [d.tag || ' ' || d.indicators || array_to_string(d.parts, '') FOR d IN fields],
                           chr(10)) AS text
    FROM kept
)
SELECT rec_no,
       CASE WHEN len([t FOR t IN tags IF regexp_full_match(t, '[0-9]{3}')]) < len(tags) THEN 'bad_tag'
            WHEN regexp_matches(concat(leader, text), '[^\t\n\r\x{20}-\x{FFFD}\x{10000}-\x{10FFFF}]') THEN 'bad_text'
            WHEN len(fields) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN text END AS body
FROM printed
