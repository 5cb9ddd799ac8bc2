"""Monitoring of features, scores and campaign reach over time."""
