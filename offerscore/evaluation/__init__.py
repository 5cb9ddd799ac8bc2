"""Model evaluation: curves, breakdowns, model comparison and uncertainty estimates."""
