"""DataFrame-in, DataFrame-out operators for reconciling two tables."""
