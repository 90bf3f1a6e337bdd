"""Mapping plans for uploaded files: column profiles for a plan author, parsing
of free-text plan documents, repair of conflicting mappings, and ingestion of
files by plan."""
