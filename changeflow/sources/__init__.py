"""Batch and streaming readers for captured feeds and exported tables."""
