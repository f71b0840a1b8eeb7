"""DataFrame-to-DataFrame transforms: aggregations, lookups, splits, filters, models."""
