"""Make this package's Python functions travel with Arrow tasks.

Pandas functions given to ``mapInPandas``/``applyInPandas`` are pickled by value, so
executors do not need the package installed; on a cluster shipping it with
``--py-files`` works as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_package_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["eventlake"])
