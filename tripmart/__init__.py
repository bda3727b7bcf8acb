"""A bronze, silver and gold warehouse for metered cab trips, built on Spark DataFrames."""

from tripmart.settings import Settings
from tripmart.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse"]
