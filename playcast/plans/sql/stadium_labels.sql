-- The label and class of each spelling of a stadium type.
-- uses: finite_rows
SELECT
    stadium_type,
    regexp_replace(regexp_replace(lower(stadium_type), '[[:punct:]]', '', 'g'), ' +', ' ', 'g') AS plain,
    regexp_replace(plain, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        .replace('outside', 'outdoor').replace('outdor', 'outdoor').replace('outddors', 'outdoor')
        .replace('outdoors', 'outdoor').replace('oudoor', 'outdoor').replace('indoors', 'indoor')
        .replace('ourdoor', 'outdoor').replace('retractable', 'rtr.') AS stadium_label,
    CASE
        WHEN regexp_matches(stadium_label, 'outdoor|open') THEN 1
        WHEN regexp_matches(stadium_label, 'indoor|closed') THEN 0
        ELSE -1
    END AS stadium_type_clean
FROM (SELECT DISTINCT stadium_type FROM finite_rows)
