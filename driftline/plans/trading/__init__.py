"""Trading: position lines offer shares, bid lines buy them, and ask prices decay while shares remain unsold."""
