"""Operators for preparing language-model training text with Spark.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to a folder of landed tables. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Code that runs in Spark's Python tasks travels with them, so executors need
# numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
