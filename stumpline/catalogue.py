"""Registry of the queries that can be run by name against a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stumpline.plans.cricket import queries as cricket
from stumpline.plans.dashboard import queries as dashboard
from stumpline.plans.landing import queries as landing
from stumpline.plans.loading import queries as loading
from stumpline.plans.maintenance import queries as maintenance
from stumpline.plans.models import queries as models
from stumpline.plans.monitoring import queries as monitoring
from stumpline.plans.quality import queries as quality

# Each query takes a session and a data directory. Those that write tables also take ``output``.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        landing,
        quality,
        maintenance,
        monitoring,
        dashboard,
        cricket,
        models,
    )
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
