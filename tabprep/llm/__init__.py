"""Operators for preparing language-model training data.

Documents are DataFrames with an identifier and a text column; every operator names its
columns as arguments, passes other columns through, and leaves intermediate tables in the
folder that ``spark.checkpoint.dir`` names.
"""
