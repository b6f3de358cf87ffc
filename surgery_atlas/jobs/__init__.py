"""Workflows that take DataFrames and an output folder, and write results and reports there."""
