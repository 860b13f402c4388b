"""Machine learning models trained on graph features."""
