"""Run the streaming jobs over a directory of input tables until all input is processed.

Each query populates a new warehouse in the session's scratch storage and returns the stored result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import HOT_BARS, REJECTED_MESSAGES
from candlemill.sources.scratch import new_scratch_path
from candlemill.sources.tables import Layout, Warehouse
from candlemill.streaming import live, monitors
