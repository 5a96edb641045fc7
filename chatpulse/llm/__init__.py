"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface over DataFrames;
:mod:`chatpulse.llm.queries` applies them to a folder of input tables.
Nothing outside this subpackage imports it.

Functions of this subpackage that run in Spark tasks travel with the job, so
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
