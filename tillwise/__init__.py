"""Customer and product analytics for online sellers, on PySpark."""

from tillwise.config import CustomerRules, ReportingPeriod
from tillwise.session import build_session

__all__ = ["CustomerRules", "ReportingPeriod", "build_session"]
