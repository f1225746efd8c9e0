"""Iterative algorithms on the graph of editors who edit the same pages."""
