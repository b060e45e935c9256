"""Queries that ingest deliveries into raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgauge.functions.sphere import NOORD_HOLLAND
from stopgauge.operators.zones import measure_zones, with_outline
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.schemas import FEED_TABLES, POPULATION, ZONE_COLUMNS
from stopgauge.sources.tables import ParquetFolder
