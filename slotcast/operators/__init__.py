"""Skew-resistant DataFrame operators. None shuffles all rows of a key to a single task."""
