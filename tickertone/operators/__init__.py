"""DataFrame-to-DataFrame transformations.

Posts and bars are always aggregated map-side before a shuffle, so a hot tag, author, symbol or day
doesn't cause data skew. Window functions run only over aggregated rows, where the time range bounds
the partition size: a series has one row per bucket, regardless of input volume.
"""
