"""Gradient-boosted tree models trained with Spark aggregations, and prediction blending."""
