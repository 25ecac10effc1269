"""DataFrame operators: ingestion, keys, row operators, running aggregates, clocks, windows, timers, user functions."""
