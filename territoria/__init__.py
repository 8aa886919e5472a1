"""territoria: analysis-ready tables from raw public statistics, built on Spark.

The library turns raw administrative geography, postal codes, boundary polygons,
property transactions, census dwelling records, income, health workforce, hiring
needs and tourism places into prepared tables, and runs data-quality checks that
return the offending rows.  Every job is a function of DataFrames; the plans are
left to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python steps that run inside Spark tasks (grouped pandas functions) are
# shipped with the job by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
