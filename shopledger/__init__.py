"""Sales and customer analytics for an online shop, written as Spark jobs."""

from shopledger.model import RawExport, Scope, Shop
from shopledger.operators.sales import Sales
from shopledger.sources.dataset import Dataset

__all__ = ["Dataset", "RawExport", "Sales", "Scope", "Shop"]
