"""Extract, preprocess and score jobs for a run date, run individually, as a pipeline or as a backfill."""
