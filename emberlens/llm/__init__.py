"""Operators that prepare large text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame.  Texts are read whole,
no group of copies, source or bucket has to fit one task, and the driver only
holds values whose size a parameter bounds.
"""
