"""Point-in-time enrichment of trades with customer records, where both feeds arrive out of order."""
