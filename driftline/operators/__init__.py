"""DataFrame operators for ordered event data. None requires all rows of a key to fit in one task."""
