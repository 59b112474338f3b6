"""Operators that prepare text corpora for training language models.

Every operator is a function over DataFrames; :mod:`climaflow.llm.jobs`
applies them to the landed tables.  Functions that run inside Python workers
are shipped with the job, so the package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
