"""corolla: classification of flower measurements at scale on Spark.

The library reads labelled measurements and scoring requests, validates and
prepares them, fits nearest-neighbour and kernel support-vector classifiers,
stores models as tables, and scores batches and streams of requests.  Every
job is a DataFrame -> DataFrame function; the heavy lifting runs on Spark.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
