"""welltally: timeliness reporting for a groundwater observation-well network on Spark.

Field offices send validation sheets twice a year; this library ingests them,
resolves each well's region, matches wells to the registry, and computes the
regional and network statistics, audits and map layers of the report, all as
DataFrame jobs.
"""

__version__ = "0.1.0"

# Functions of this package used inside Python tasks (Arrow-batched grouped
# maps) are shipped with the task by value, so executors need no installed
# copy of the package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
