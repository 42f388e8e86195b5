"""DataFrame-to-DataFrame transformations.

All are designed for skewed data, where one room, file or duplicated row may account for a third of
all rows: groups are pre-aggregated before the shuffle, and order-dependent operations are split
into bounded buckets.
"""
