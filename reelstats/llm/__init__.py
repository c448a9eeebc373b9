"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. A module also holds the job
that applies its operator to the tables under a folder, as a function of
``(spark, base)``.
"""
