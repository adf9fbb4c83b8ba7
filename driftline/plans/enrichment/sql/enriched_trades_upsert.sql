SELECT *
FROM {{trade_enrichment_stream}}
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY phase = 'corrected' DESC) = 1
