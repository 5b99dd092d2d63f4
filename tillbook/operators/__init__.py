"""DataFrame-in, DataFrame-out jobs, one module per area of the till."""
