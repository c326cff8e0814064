"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
