"""Preparing text corpora for training: filtering, deduplication, mixing, packing.

Operators take DataFrames and keep every row of their input accountable; each
module also offers one query function of (spark, data folder) that applies the
operator to a whole table and returns its full result.  Nothing outside this
subpackage imports it.
"""
