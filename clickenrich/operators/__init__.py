"""DataFrame-to-DataFrame operators: snapshots, notifications, look-ups, enrichment, layouts."""
