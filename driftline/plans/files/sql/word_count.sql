-- Full Unicode lower-casing turns a dotted capital I into an i and a combining dot.
WITH lowered AS (SELECT lower(replace(text, 'İ', 'i' || chr(775))) AS text FROM documents)
SELECT word, count(*) AS n_occurrences
FROM (
    SELECT unnest(regexp_split_to_array(regexp_replace(text, '\W+$', ''), '\W+')) AS word
    FROM lowered
    WHERE NOT regexp_full_match(text, '\W+')
)
GROUP BY ALL
