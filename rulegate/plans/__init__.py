"""End-to-end batch plans built from the operators, and their runners over a data folder."""
