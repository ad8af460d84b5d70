"""Writers of result tables (CSV, JSON lines, Parquet) under a run folder, with read-back."""
