"""Text and vector operators for preparing language-model training data.

Functions that run inside tasks travel with them, so executors need the
third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
