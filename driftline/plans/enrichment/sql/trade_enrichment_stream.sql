-- An update is still kept on arrival if it is at or above the watermark, or the newest below it.
WITH timed AS (
    SELECT t.*, advance.advanced_at AS settles_at
    FROM {{trades_with_watermark}} AS t
    ASOF LEFT JOIN {{watermark_advances}} AS advance ON t.trade_ms <= advance.watermark_ms
), matched AS (
    SELECT t.*,
        max(u.version) FILTER (u.arrived_at <= t.arrived_at AND u.update_ms <= t.trade_ms) AS early,
        max(u.version) FILTER (u.arrived_at <= t.arrived_at AND u.update_ms < t.watermark_ms) AS newest_below,
        max(u.version) FILTER (coalesce(u.arrived_at <= t.settles_at, true) AND u.update_ms <= t.trade_ms) AS final
    FROM timed AS t LEFT JOIN {{versions}} AS u USING (customer_id)
    GROUP BY ALL
), answers AS (
    SELECT *,
        CASE
            WHEN early IS NULL OR early < newest_below THEN 'No customer info available' ELSE early.info
        END AS early_info,
        CASE WHEN final IS NULL THEN 'No customer info available' ELSE final.info END AS final_info
    FROM matched
)
SELECT msg_id, 'early' AS phase, trade_ms, customer_id, trade_info, early_info AS customer_info FROM answers
UNION ALL
SELECT msg_id, 'corrected', trade_ms, customer_id, trade_info, final_info FROM answers
WHERE final_info IS DISTINCT FROM early_info AND coalesce(trade_ms > watermark_ms, true)
