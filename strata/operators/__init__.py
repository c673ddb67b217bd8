"""DataFrame -> DataFrame operators: discovery, flattening, load selection,
history, deduplication and data-quality checks."""
