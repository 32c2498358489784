"""Prepare text corpora for language model training: filter, deduplicate, decontaminate, tokenise and pack.

Document operators take a DataFrame and the names of its id and text columns. They read no other columns, which
avoids column name collisions. Unless documented otherwise, null text is treated as empty, ids may be null or
duplicated, the output has one row per input row, and an empty input produces an empty output.
"""
