"""Table schemas, loaders and file sources and sinks."""
