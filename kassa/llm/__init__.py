"""Preparing text corpora for language models: filtering, de-duplication, mixing, tokens.

Every operator takes a DataFrame and column names and returns a DataFrame; the
``*_job`` functions apply it to a folder of Parquet tables.  Conventions shared
by all of them: a null text is an empty text, texts are processed whole, only
the named columns are read (so other columns may have any name), an empty
table gives an empty result, and repeated rows are each given a result unless
the operator says otherwise.
"""
