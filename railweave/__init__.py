"""Merge GTFS feeds into one rail timetable with shared stations and analyse it with Spark."""

import sys

from pyspark import cloudpickle

from railweave.config import Settings
from railweave.feeds import FeedSet

# Pickle task-side helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FeedSet", "Settings"]
