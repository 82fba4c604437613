"""Analytical reports. Each takes DataFrames, so it works on both raw feeds and stored models."""
