"""tidemark: recurring-sponsorship growth analytics and forecasts on Spark.

The package turns versioned sponsorship facts, stop records, revenue lines,
outreach events and monthly economic indicators into monthly start, stop and
net-growth series, enriches them with covariates, and fits Holt-Winters and
regression-with-AR-error models to many series in parallel.

Sub-packages:

* ``sources``   -- declared input schemas, table readers, workbook/JDBC/CSV I/O
* ``functions`` -- column expressions (month buckets, channel rules, reach)
* ``operators`` -- reusable DataFrame operators (versions, series, statistics,
                   model fitting)
* ``plans``     -- the jobs: one function per report or table, each taking
                   ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the monthly counts
"""

from pyspark import cloudpickle as _cloudpickle

# Grouped model fits and stateful streaming functions run in Python workers.
# Shipping this package's functions by value lets them run on executors that
# do not have the package installed.
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
