"""Jobs that write: ingestion, warehouse builds, resumption, nightly refresh and increments."""
