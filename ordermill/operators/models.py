"""A lazily built registry of one snapshot's models, for jobs that need several of them."""

from collections.abc import Callable, Hashable, Iterable
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame

from ordermill.operators import marts, staging, weekly
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize

STAGING_VIEWS = ("stg_orders", "stg_customers", "stg_order_items")
MART_TABLES = ("dim_customer", "dim_product", "fct_orders", "fct_order_items")
WEEKLY_VIEW = "agg_weekly_product"
MODELS = (*STAGING_VIEWS, *MART_TABLES, WEEKLY_VIEW)

# Marts that are plain column projections of a staging model.
_PROJECTIONS = {
    "dim_customer": ("stg_customers", marts.dim_customer),
    "fct_orders": ("stg_orders", marts.fct_orders),
    "fct_order_items": ("stg_order_items", marts.fct_order_items),
}


class _LazyModel(cached_property):
    """A thread-safe cached property that builds its model only once, even under concurrent access."""

    def __get__(self, models: "Models | None", owner: type | None = None):
        if models is None:
            return self
        with models._locks[self.attrname]:
            return super().__get__(models, owner)


class Models:
    """The raw snapshot and its eight models, accessible as ``models.dim_product`` or ``models["dim_product"]``.

    Each model is built on first access. Expensive models with many consumers are materialized to scratch
    storage once. Keyword arguments override the model of the same name, for example with a stored table,
    and all downstream models then build on the override.
    """

    def __init__(self, raw_orders: DataFrame, **overrides: DataFrame):
        if unknown := overrides.keys() - set(MODELS):
            raise ValueError(f"No such models: {sorted(unknown)}")
        self.raw_orders = raw_orders
        self._locks = {name: Lock() for name in MODELS}
        self._stored: dict[Hashable, DataFrame] = {}
        vars(self).update(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def prepared(self, *names: str) -> "Models":
        """Eagerly build the named models in parallel and return ``self``."""
        run_in_parallel(
            self.raw_orders.sparkSession,
            *[partial(getattr, self, name) for name in names],
        )
        return self

    def replacing(self, **overrides: DataFrame) -> "Models":
        """Return a copy with the given models overridden. Other models already built are reused, not rebuilt."""
        cached_models = {
            name: model for name, model in vars(self).items() if name in MODELS
        }
        return Models(self.raw_orders, **{**cached_models, **overrides})

    def origin(self, name: str) -> str:
        """Return the staging model that a mart is a projection of, or else ``name`` (e.g. for a stored mart)."""
        if name not in _PROJECTIONS:
            return name
        staging_name, project = _PROJECTIONS[name]
        return (
            staging_name
            if self[name].sameSemantics(project(self[staging_name]))
            else name
        )

    def by_origin(self, names: Iterable[str]) -> dict[str, list[str]]:
        """Group model names by :meth:`origin`, so that each group can share a single scan."""
        groups = {}
        for name in names:
            groups.setdefault(self.origin(name), []).append(name)
        return groups

    def stored(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the shared result cached under ``key``, materializing it to scratch storage on first access."""
        if key not in self._stored:
            self._stored[key] = materialize(build())
        return self._stored[key]

    @_LazyModel
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @_LazyModel
    def stg_customers(self) -> DataFrame:
        return materialize(staging.stg_customers(self.stg_orders))

    @_LazyModel
    def stg_order_items(self) -> DataFrame:
        return materialize(staging.stg_order_items(self.stg_orders))

    @_LazyModel
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers)

    @_LazyModel
    def dim_product(self) -> DataFrame:
        return materialize(marts.dim_product(self.stg_order_items))

    @_LazyModel
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders)

    @_LazyModel
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items)

    @_LazyModel
    def agg_weekly_product(self) -> DataFrame:
        return materialize(
            weekly.agg_weekly_product(self.fct_order_items, self.dim_product)
        )
