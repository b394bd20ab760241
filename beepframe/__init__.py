"""Spark jobs for repeated-measures panel data such as experience-sampling studies.

Subpackages:

- ``sources``: declared-schema table loaders, raw export readers, catalog parsing.
- ``functions``: column expressions shared by every job.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: whole jobs of the form ``job(spark, root) -> DataFrame``.
- ``streaming``: incremental ingestion and live counts.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions used inside pandas UDFs travel to Python workers by value, so the
# workers do not need this package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
