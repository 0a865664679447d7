"""tripmart: taxi-trip marts, data quality, serving datasets and lineage on Spark.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst can fuse, prune and push down across the whole
chain. Jobs that read tables from a folder and store results live in
``tripmart.plans.jobs``.
"""

__version__ = "0.1.0"
