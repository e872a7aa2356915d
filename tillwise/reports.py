"""The catalogue of ready-made reports. Each is a function of a session and a folder of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.customers import queries as customers
from tillwise.dashboard import queries as dashboard
from tillwise.finance import queries as finance
from tillwise.models import queries as models
from tillwise.plans import queries as plans
from tillwise.shop import queries as shop
from tillwise.streaming import queries as streaming

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (customers, shop, dashboard, finance, models, plans, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("read_", "_"))
}
