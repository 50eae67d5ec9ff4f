"""Model training, evaluation and persistence on MLlib."""
