"""Operators that prepare large text, web and vector collections for model training."""
