"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes DataFrames and returns DataFrames; the work runs in Spark tasks and
intermediate tables go to the session's shared checkpoint folder.  Nothing else in the
library imports this subpackage.
"""
