"""Jobs that prepare text for training language models.

Each module holds one job over a table of texts and its general interface;
the functions of ``(spark, tables_dir)`` at a module's end run it over the
whole tables of a folder. Nothing else in the library imports this package.
"""

import sys

from pyspark.cloudpickle import cloudpickle

# Functions that run in tasks travel with the job, so executors needn't have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
