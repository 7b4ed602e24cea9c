"""Model training, persistence and inference. Missing features are always treated as 0."""
