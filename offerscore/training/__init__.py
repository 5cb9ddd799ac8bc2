"""Model training: tree models, baselines, calibration, clustering and a points-based scorecard."""
