"""Reusable DataFrame transformations that stay parallel when the data is skewed towards one region."""
