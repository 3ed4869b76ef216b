"""Registry for looking up and running jobs by name.

A job is a public function whose first parameters are ``spark`` and ``data_dir`` and that returns
a DataFrame. Jobs defined in any module listed here are discovered automatically.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.models import (
    churn,
    demand,
    payments,
    recommendations,
    return_risk,
    segments,
)
from tillhouse.plans import (
    erasure,
    history_jobs,
    incremental,
    mart,
    point_in_time,
    stage_jobs,
    table_jobs,
    twin,
    uploads,
    uploads_to_gold,
)
from tillhouse.quality import columns, keys, layers, loads, rules
from tillhouse.reports import (
    baskets,
    customers,
    estimates,
    finance,
    loyalty,
    products,
    returns,
    sales,
)
from tillhouse.streaming import replay
from tillhouse.streaming.ingest import (
    CustomerSnapshots,
    UniquePayments,
    UploadedOrders,
    ValidatedLines,
)
from tillhouse.streaming.matching import OrderPaymentMatch
from tillhouse.streaming.orders import DailyStoreOrders, OrderStatus, OrderTotals

Job = Callable[..., DataFrame]

TOPICS = {
    "Medallion stages and tables": (stage_jobs, table_jobs, mart, erasure),
    "Dimension history": (history_jobs, point_in_time),
    "Late and corrected rows": (incremental,),
    "Uploads and test data": (uploads, uploads_to_gold, twin),
    "Data tests": (columns, keys, layers, loads, rules),
    "Reports": (
        sales,
        finance,
        returns,
        customers,
        loyalty,
        products,
        baskets,
        estimates,
    ),
    "Stream backfills": (replay,),
    "Models": (churn, demand, payments, recommendations, return_risk, segments),
}

STREAMS = {
    stream.name: stream
    for stream in (
        UploadedOrders,
        CustomerSnapshots,
        ValidatedLines,
        UniquePayments,
        DailyStoreOrders,
        OrderPaymentMatch,
        OrderTotals,
        OrderStatus,
    )
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def all_jobs() -> dict[str, Job]:
    """Return all registered jobs, keyed by name."""
    return discover_jobs(*(module for modules in TOPICS.values() for module in modules))
