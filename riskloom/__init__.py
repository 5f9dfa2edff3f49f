"""riskloom: a Spark-native market-risk analytics library.

It turns landed vendor quotes, topic records, news responses, text-model logits,
option chains and yield observations into deduplicated bronze tables, daily
technical / sentiment / options / macro features, a next-day value-at-risk label,
and a boosted-tree model with its metrics and audits.

Layout:
  sources/    readers of the landed tables, keyed table writes, history exports
  functions/  column expressions (rules, encodings, safe arithmetic)
  operators/  DataFrame -> DataFrame building blocks per domain
  streaming/  restartable topic ingestion with Structured Streaming
  plans/      end-to-end jobs: each takes (spark, data_dir) and returns a DataFrame
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
