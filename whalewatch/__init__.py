"""Customer-value analytics for betting sites, built on PySpark.

The package predicts which clients become high rollers and measures how early they can be
identified. It ingests raw exports, builds point-in-time features, labels clients, trains and
evaluates classifiers, and reports on deposits and client lifecycles.
"""

__version__ = "0.1.0"
