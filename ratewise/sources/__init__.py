"""Sources and sinks: declared schemas, raw-text ingest, page and archive extraction."""
