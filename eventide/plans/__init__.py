"""Whole jobs and planning helpers built from the operators."""
