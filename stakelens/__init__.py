"""Liquid-staking analytics on Spark: account decoding, token registries,
pool valuation and share-price history as DataFrame jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (Arrow-batched
# UDFs, mapInPandas bodies) are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
