"""Core data transformations, implemented as functions and small classes over DataFrames and tables."""
