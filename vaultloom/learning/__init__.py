"""Event log models for prediction, recommendation, segmentation and outlier detection."""
