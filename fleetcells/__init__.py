"""Sort, store, index and analyse city-bus GPS readings with PySpark."""

from fleetcells.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
