"""Data quality audits for the completeness, freshness and consistency of the source, lake and lookups."""
