"""Trained models that complement the manually configured scores and thresholds."""
