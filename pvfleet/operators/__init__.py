"""DataFrame -> DataFrame operators: deduplication, as-of joins, enrichment,
grid alignment, period rollups, data quality and reports."""
