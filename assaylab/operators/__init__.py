"""DataFrame-to-DataFrame operators: ingest, metadata, scaling, screening, neighbours,
splits, selection, principal components, models and evaluation."""
