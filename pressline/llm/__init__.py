"""Operators for preparing language-model training text.

Every operator takes a DataFrame of texts and column names, reads only the columns it needs
and leaves the rest alone.  Unless its docstring says otherwise a NULL text counts as an
empty one, and an empty table gives an empty result.

Functions of this package that run inside Spark's Python workers are sent by value, so the
workers need the third-party modules but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
