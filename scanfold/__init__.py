"""scanfold: consolidate vulnerability-scan exports with Spark.

Reads scanner exports (Nessus CSV and XML, RSAS and AWVS reports, Nmap XML,
workbooks and nested ZIP bundles), normalizes them into one findings table
and builds the medium-or-higher lists, per-host and per-URL summaries and
open-port surveys as DataFrame jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (file parsers, workbook writers) is
# shipped with the task itself, so executors need no installed copy of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
