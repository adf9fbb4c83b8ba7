-- The lines of both feeds with their fields, and the number of the first bad one.
WITH cut AS (
    SELECT 'positions' AS feed_name, *, string_split(rtrim(raw_line, ','), ',') AS fields FROM position_lines
    UNION ALL
    SELECT 'bids', *, string_split(rtrim(raw_line, ','), ',') FROM bid_lines
), trimmed AS (
    SELECT *,
        regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS price_text,
        regexp_extract(
            price_text,
            '^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$',
            ['sign', 'whole', 'fraction', 'power']
        ) AS hex
    FROM cut
), typed AS (
    SELECT *,
        fields[1] AS symbol,
        CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS quantity,
        CASE
            WHEN regexp_full_match(price_text, '[+-]?(NaN|Infinity)')
                THEN CAST(ltrim(price_text, '+') AS FLOAT)
            WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
                THEN CAST(rtrim(price_text, 'fFdD') AS FLOAT)
            WHEN hex.whole || hex.fraction <> ''
                THEN CAST(
                    CAST(hex.sign || '1' AS DOUBLE) * TRY_CAST('0x' || hex.whole || hex.fraction AS UBIGINT)
                    * pow(2, TRY_CAST(hex.power AS INTEGER) - 4 * length(hex.fraction)) AS FLOAT
                )
        END AS price,
        CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS expiry
    FROM trimmed
)
SELECT feed_name, msg_id, arrived_at, raw_line, len(fields) AS n_fields, symbol, quantity, price, expiry,
    CASE
        WHEN quantity IS NULL THEN 2
        WHEN price IS NULL THEN 3
        WHEN feed_name = 'positions' AND expiry IS NULL THEN 4
    END AS bad_field
FROM typed
