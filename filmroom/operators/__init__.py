"""Operators that transform DataFrames or fit models on them. None requires an output directory."""
