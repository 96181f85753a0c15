"""parcela: property-listing analytics on Apache Spark.

Spatial enrichment of listings (containing zones, nearest blocks, distances to
amenities), quantities and flags mined from listing text, profiling and
cascaded imputation, outlier treatment, price models with spatial
cross-validation, and corpus analytics over a speech collection.  Every job is
a DataFrame program: Spark partitions, shuffles and optimises the work.
"""

__version__ = "0.1.0"
