"""Training-data preparation: language, quality, secrets, duplicates, mixing, sharding, packing.

Every operator takes and returns DataFrames.  ``queries`` applies the operators
to the ``documents``, ``embeddings`` and ``pages`` tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Code that runs in tasks travels with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
