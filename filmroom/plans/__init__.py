"""End-to-end jobs. Each takes input tables and models and writes its results to an output folder."""
