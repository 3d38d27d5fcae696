"""DataFrame-to-DataFrame operators: ingest, history, dimensions, star, analytics."""
