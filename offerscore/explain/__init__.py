"""Model explainability and what-if analysis."""
