"""streamfit: incremental regression on record streams, built on Spark.

Reads CSV exports, NDJSON feeds and message topics; decodes and cleans
records; trains a linear CO2 model one micro-batch at a time with executors
doing the work; keeps a versioned model store; and scores tables or streams.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    # Functions that run inside Python tasks (mapInPandas, applyInPandas) are
    # pickled by value, so executors need not have this package installed.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
