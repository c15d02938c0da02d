"""Care-operations analytics on Apache Spark.

Transforms the raw feeds of an elder-care programme into cleansed tables, change history, fact tables and data marts.
"""

from careops.plans.warehouse import Warehouse
from careops.settings import Settings

__all__ = ["Settings", "Warehouse"]
