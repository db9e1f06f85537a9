"""DataFrame-to-DataFrame transformations.

Entries, files, reports, lab results and requests can be heavily skewed by subject, so they are
pre-aggregated before a shuffle or salted into shards. Tables keyed by subject and date have at most
one row per subject per day, so windows partitioned by subject are safe on them.
"""
