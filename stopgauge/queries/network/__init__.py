"""Queries on trip stop sequences and the transit network that they form."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from stopgauge.functions.parsing import SECONDS_PER_HOUR
from stopgauge.operators import network
from stopgauge.plans.model import STOPS, ZONES, ServiceModel
from stopgauge.queries.stops import TYPICAL_WEEKDAY
from stopgauge.sources.tables import ParquetFolder, TableSource
