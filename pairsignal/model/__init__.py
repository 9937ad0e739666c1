"""Gradient-boosted trees: MLlib training, model persistence, scoring, validation, calibration and explainability."""
