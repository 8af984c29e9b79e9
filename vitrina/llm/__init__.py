"""Operators that prepare text collections for language-model training.

Every operator takes a DataFrame of documents (an id and a text column; other columns are
ignored unless stated) and returns a DataFrame.  Work on characters and words runs in
Arrow batches as numpy arrays; grouping, joining and ordering is left to Spark.
"""
