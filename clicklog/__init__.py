"""Click-log feature engine on Spark.

DataFrame-in, DataFrame-out operators that turn ad-impression logs into
conversion-model features, plus MLlib jobs that train, score and evaluate
boosted-tree purchase models.  Every operator is a lazy Spark plan: the work
runs on the executors, partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
