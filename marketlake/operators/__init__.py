"""DataFrame-in, DataFrame-out building blocks: analytics, feed checks, loads, constraints, models."""
