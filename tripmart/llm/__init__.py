"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and, at its
end, a ready-made query over a folder of Parquet tables. Nothing else in the library imports this
subpackage.
"""
