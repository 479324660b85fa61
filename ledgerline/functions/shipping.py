"""Making library functions that run inside Python workers usable there.

Functions passed to ``mapInPandas`` are pickled on the driver. By default a function is
pickled by reference to its module, which the workers would then have to import; when the
package is not installed on the executors that fails. Modules that define such functions
register themselves here so their functions travel by value instead. Wrapped functions
(``functools.lru_cache`` and the like) are always pickled by reference, so those modules
use none.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Shipped functions may refer to this module through the globals of their own.
ship_by_value(__name__)
