"""Splitting, regressors, cross-validated search, metrics and the model archive."""
