"""Boosted-tree models for loan default prediction: training, cross-validation and scoring."""
