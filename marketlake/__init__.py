"""Spark-native analytics over landed Indian-exchange market data.

Loaders turn landed end-of-day files, JSON captures, XBRL filings and live
feed frames into typed tables; operators answer market questions (rankings,
breadth, 52-week extremes, option chains, surveillance lists, filing facts,
live boards) for every symbol and date at once. Everything is a lazy Spark
DataFrame plan; Python runs on executors, in Arrow batches, only where a
payload format needs the standard library (ZIP, CSV inside ZIP, XML, strict
whole-text JSON), to write monthly ZIP bundles, and to solve for implied
volatility.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# The Python that runs on executors (archive, CSV, XML and JSON readers) is
# shipped inside the pickled functions, so workers need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
