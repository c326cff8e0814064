"""cellforge: load relational tables into a sorted, versioned wide-column store with Spark.

Sub-packages:

* ``functions`` - text rendering, literal splitting, dates, code pages;
* ``operators`` - DataFrame operators: window, keep-last, cells, versions, regions;
* ``sources`` - staging, JDBC, encoded dumps, cell files and the store table;
* ``plans`` - whole loads built from the operators;
* ``streaming`` - continuous loads with Structured Streaming;
* ``jobs`` - ready-made jobs over a folder of source tables.

``python -m cellforge --list`` shows the jobs; ``python -m cellforge load
<table> <yyyyMMdd> <folder> --store <root>`` runs one table's load, and
``python -m cellforge run`` one from a database or staged dumps.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
