"""Find suspicious interviews in survey fieldwork with Spark."""

import sys

from pyspark import cloudpickle

from fieldaudit.settings import Consent, Settings

__all__ = ["Consent", "Settings"]
__version__ = "0.1.0"

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
