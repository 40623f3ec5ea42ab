"""Prediction and segmentation models trained on deals and site activity."""
