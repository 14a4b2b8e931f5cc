"""medianfold: exact running and grouped statistics over contribution records, on Spark.

Functions and classes of this package that run inside Python workers (the ordered running-median
pass and the streaming state functions) are pickled by value, so executors need no installed copy
of the package.
"""

from pyspark import cloudpickle as _cloudpickle

import medianfold as _self

_cloudpickle.register_pickle_by_value(_self)
