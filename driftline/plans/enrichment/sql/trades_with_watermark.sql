SELECT trades.*, watermark_ms
FROM trades ASOF LEFT JOIN {{watermark_advances}} AS advance ON trades.arrived_at > advance.advanced_at
