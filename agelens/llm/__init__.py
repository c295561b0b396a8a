"""Text corpus preparation for language-model training: filtering, deduplication, decontamination, mixing, sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and return DataFrames. Other
columns pass through unless overwritten by an output column of the same name. `jobs` runs the operators on a
data directory. Nothing else in the library depends on this package.
"""
