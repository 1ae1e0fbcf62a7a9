"""Jobs that publish reports, extracts and summaries for downstream consumers."""
