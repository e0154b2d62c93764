"""Training-data operators: each module holds one operator over documents, pages or benchmark tables.

Operators take and return DataFrames. A result column replaces a column of the
same name, whatever its case, so extra input columns never clash.
"""
