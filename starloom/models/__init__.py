"""Prediction and segmentation models trained on the marketplace data."""
