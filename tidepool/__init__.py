"""tidepool: stream and text analytics as Spark DataFrame operators.

Every operator is a function from DataFrame to DataFrame (or a small
builder of such functions) that composes with ``df.transform``.  Order
sensitive operators take an explicit ordering column (``seq``) because a
DataFrame has no arrival order of its own.
"""

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"

try:
    # Python functions that run on executors (mapInPandas machines, state
    # functions, data sources) are shipped by value, so executors need not
    # have this package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
