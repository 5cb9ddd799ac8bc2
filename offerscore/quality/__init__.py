"""Data quality checks before scoring: text batch validation, duplicate key audits and feature profiling."""
