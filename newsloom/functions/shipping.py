"""Make the package's Python UDF code travel with each task.

Arrow UDFs run in executor Python workers, which import the module that
defined the function. When the package is not installed on the executors
(a notebook, a job submitted without ``--py-files``), registering it with
cloudpickle's pickle-by-value sends the UDF code with the task instead.
Installing the package on every executor makes this unnecessary but harmless.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_with_tasks() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["newsloom"])
        _done = True
