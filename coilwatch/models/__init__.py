"""Estimators, fitted models and training datasets."""
