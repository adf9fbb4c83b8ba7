"""Feed profiling for tuning watermarks and detecting hot keys."""
