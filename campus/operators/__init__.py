"""Building blocks shared by the reports: ingest, rollups, sketches, models."""
