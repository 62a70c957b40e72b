"""DataFrame operators: each takes and returns DataFrames, so Catalyst plans the whole chain."""
