"""Reports on stops, stations and routes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from stopgauge.plans.model import CALLS, STOPS, TRIPS, ServiceModel

# Default service date for single-day reports: an ordinary Tuesday.
TYPICAL_WEEKDAY = datetime.date(2024, 3, 12)
