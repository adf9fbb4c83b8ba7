SELECT person_id, array_to_string(octets, '.') AS ip,
    ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS ip_number
FROM (
    SELECT person_id, CASE WHEN list_max(numbers) <= 255 THEN numbers END AS octets
    FROM (
        SELECT person_id,
            CASE
                WHEN regexp_full_match(ip_text, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                    THEN CAST(string_split(ip_text, '.') AS BIGINT[])
            END AS numbers
        FROM persons
    )
)
