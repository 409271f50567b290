"""DataFrame operators: preparation, routing, batching, clustering, scoring and queries."""
