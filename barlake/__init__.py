"""barlake: a Spark-native market-data lake and strategy analytics library.

Raw trades and vendor payloads become OHLCV bars in a bronze, silver and gold
Parquet lake; bars feed indicators, strategy signals, backtests, statistics
and models.  Every operator is a function from DataFrame to DataFrame that
handles many symbols or strategies in one Spark plan.
"""

import sys

from barlake.session import checkpoint_dir, get_session, stored

# Functions of this package that run inside Python workers (grouped pandas
# functions, pandas UDFs) are shipped by value, so executors do not need the
# package installed or on their path.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["checkpoint_dir", "get_session", "stored"]
