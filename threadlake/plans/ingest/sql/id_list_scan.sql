-- The first CSV field of each line, stripped; blank ones are dropped.
WITH fields AS (
    SELECT if(
        line_text LIKE '"%',
        replace(regexp_extract(line_text, '^"((?:[^"]|"")*)"', 1), '""', '"'),
        split_part(line_text, ',', 1)
    ) AS field
    FROM post_id_lines
)
SELECT regexp_replace(field, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS post_id
FROM fields
WHERE post_id <> ''
