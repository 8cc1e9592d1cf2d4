"""DataFrame-to-DataFrame operators: ingestion, roll-ups, views and analytics."""
