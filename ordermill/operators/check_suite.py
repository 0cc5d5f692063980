"""The 65 data quality checks for a snapshot and its models, reported as violation rows and as a summary."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ordermill.frames import (
    with_literal_columns,
    create_local_dataframe,
    lookup_join,
    union_all,
)
from ordermill.functions.items import item_count
from ordermill.functions.rules import (
    invalid_item_count,
    has_invalid_header,
    has_no_items,
    has_total_mismatch,
)
from ordermill.operators import checks, marts
from ordermill.operators.marts import LINE_FACT_COLUMNS, ORDER_FACT_COLUMNS
from ordermill.operators.models import WEEKLY_VIEW, Models
from ordermill.operators.staging import LINE_COLUMNS, line_key
from ordermill.operators.weekly import WEEKLY_COLUMNS
from ordermill.session import run_in_parallel
from ordermill.sources.scratch import materialize, materialize_observing

# Declarative column checks: required columns, unique keys, foreign keys and accepted values.
REQUIRED_COLUMNS = {
    "raw_orders": ("order_id",),
    "stg_orders": (
        "order_id",
        "customer_id",
        "customer_name",
        "order_date",
        "order_total",
        "order_items",
    ),
    "stg_customers": ("customer_id", "customer_name"),
    "stg_order_items": LINE_COLUMNS,
    "dim_customer": ("customer_id", "customer_name"),
    "dim_product": ("product_id", "product_name"),
    "fct_orders": ORDER_FACT_COLUMNS,
    "fct_order_items": LINE_FACT_COLUMNS,
    "agg_weekly_product": WEEKLY_COLUMNS,
}
UNIQUE_KEYS = {
    "raw_orders": "order_id",
    "stg_orders": "order_id",
    "stg_customers": "customer_id",
    "stg_order_items": "order_item_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "fct_orders": "order_id",
    "fct_order_items": "order_item_id",
}
FOREIGN_KEYS = {
    ("fct_orders", "customer_id"): "dim_customer",
    ("fct_order_items", "order_id"): "fct_orders",
    ("fct_order_items", "customer_id"): "dim_customer",
    ("fct_order_items", "product_id"): "dim_product",
    ("agg_weekly_product", "product_id"): "dim_product",
}
ACCEPTED_VALUES = {("agg_weekly_product", "is_top_seller"): (0, 1)}

# The column that identifies each relation's rows in violation reports.
ROW_KEYS = {**UNIQUE_KEYS, "agg_weekly_product": "product_id"}

VIOLATIONS_SCHEMA = (
    "relation string, check_name string, column_name string, row_key string, line_number int, week_start date, "
    "offender string"
)
_RESULTS_SCHEMA = (
    "relation string, check_name string, column_name string, failures bigint"
)


class Check(NamedTuple):
    """Identifies a check in the summary. A ``column_name`` of ``*`` means the check spans multiple columns."""

    relation: str
    check_name: str
    column_name: str = "*"


def find_null_values(models: Models) -> DataFrame:
    """Return one row per null in a required column, with its row key."""
    return union_all(
        checks.check_not_null(models[relation], *columns).select(
            lit(relation).alias("relation"),
            "column_name",
            col(ROW_KEYS[relation]).cast("string").alias("row_key"),
        )
        for relation, columns in REQUIRED_COLUMNS.items()
    )


def repeated_keys(models: Models) -> DataFrame:
    """Return the duplicate values of every unique key.

    Each key is counted in a separate job, and only its duplicates are materialized. In a single plan, adaptive query
    execution would divide the cores among the keys, leaving all values of the largest key in the memory of one or
    two tasks.
    """

    def find_duplicates(relation: str, column: str) -> DataFrame:
        return to_violation_rows(
            materialize(checks.check_unique(models[relation], column)),
            relation,
            column,
            "key_value",
        )

    jobs = [
        partial(find_duplicates, relation, column)
        for relation, column in UNIQUE_KEYS.items()
    ]
    return union_all(run_in_parallel(models.raw_orders.sparkSession, *jobs))


def find_orphaned_keys(child_models: Models, parent_models: Models) -> DataFrame:
    """Return foreign key values with no parent row. The child and parent models may come from different snapshots."""
    return union_all(
        to_violation_rows(
            checks.check_relationship(
                child_models[relation], column, parent_models[parent]
            ),
            relation,
            column,
            "key_value",
        )
        for (relation, column), parent in FOREIGN_KEYS.items()
    )


def find_unaccepted_values(models: Models) -> DataFrame:
    """Return values that are not among their column's accepted values."""
    return union_all(
        to_violation_rows(
            checks.check_accepted_values(models[relation], column, values),
            relation,
            column,
            "bad_value",
        )
        for (relation, column), values in ACCEPTED_VALUES.items()
    )


def to_violation_rows(
    violations: DataFrame, relation: str, column: str, value_column: str
) -> DataFrame:
    """Convert a column check's result to a common schema so it can be unioned with those of other columns."""
    normalized = violations.withColumn(
        column, col(column).cast("string")
    ).withColumnRenamed(column, value_column)
    return with_literal_columns(normalized, relation=relation, column_name=column)


def find_violations(models: Models, failing_checks: Iterable[Check]) -> DataFrame:
    """Return one row for each failure that :func:`check_summary` counts for the given checks.

    ``row_key`` identifies the failing row, along with ``line_number`` or ``week_start`` for line-level or weekly
    checks. ``offender`` holds every column the check selects, as JSON.

    A single scan finds the nulls in all failing columns of a relation and of any mart that is a projection of it.
    """

    def list_violations(check: Check) -> DataFrame:
        rows, key, location_columns = _select_failing_rows(models, check)
        violations = rows.select(
            col(key).cast("string").alias("row_key"),
            *location_columns,
            _row_to_json(rows).alias("offender"),
        )
        return with_literal_columns(violations, **check._asdict())

    violation_dfs, null_columns = [], {}
    for check in failing_checks:
        if check.check_name == "not_null":
            null_columns.setdefault(check.relation, []).append(check.column_name)
        else:
            violation_dfs.append(list_violations(check))
    for origin, relations in models.by_origin(null_columns).items():
        violation_dfs.append(
            _list_null_violations(
                models,
                origin,
                {relation: null_columns[relation] for relation in relations},
            )
        )
    return union_all(
        [
            create_local_dataframe(
                models.raw_orders.sparkSession, [], VIOLATIONS_SCHEMA
            ),
            *violation_dfs,
        ]
    )


def failed_checks(summary: DataFrame) -> list[Check]:
    """Return the checks with at least one failure in the summary."""
    return sorted(
        starmap(
            Check, summary.filter(col("failures") > 0).select(*Check._fields).collect()
        )
    )


def check_summary(models: Models) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status``. All checks are always evaluated.

    Orders are cast and parsed once. The line fact table is scanned three times: for nulls and foreign keys, for its
    own keys and totals, and to recompute the weekly metrics. Staged lines backed by the same files share those scans.
    """

    def run_group(group: Callable[[Models], list[DataFrame]]) -> DataFrame:
        return materialize(union_all(group(models)).coalesce(1))

    groups = (_run_raw_checks, _run_order_and_line_checks, _run_weekly_checks)
    results = union_all(
        run_in_parallel(
            models.raw_orders.sparkSession,
            *[partial(run_group, group) for group in groups],
        )
    )
    return results.withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("fail")
    )


class _LineCensus(NamedTuple):
    """Statistics on an order line table, used by the checks.

    ``uses`` has one row per customer and one per product, with ``lines`` and ``null_<column>`` counts. ``orders`` has
    one row per order id. The remaining counts are observed while those two DataFrames are materialized.
    """

    uses: DataFrame
    orders: DataFrame
    nulls: Mapping[str, int]
    lines: int
    repeated_positions: int
    repeated_keys: int

    @classmethod
    def of(cls, lines: DataFrame) -> "_LineCensus":
        null_aggs = [
            count_if(isnull(name)).alias(f"null_{name}") for name in lines.columns
        ]
        keyed_lines = lines.withColumns(
            {"customer": col("customer_id"), "product": col("product_id")}
        )
        fk_counts = keyed_lines.groupingSets(
            [["customer"], ["product"]], "customer", "product"
        ).agg(
            grouping("customer").alias("of_product"),
            count("*").alias("lines"),
            *null_aggs,
        )
        positions = lines.groupBy("order_id", "line_number").agg(
            count("*").alias("lines"),
            F.sum("line_revenue").alias("item_total"),
            count_if(~col("order_item_id").eqNullSafe(line_key())).alias("odd_keys"),
        )
        orders = positions.groupBy("order_id").agg(
            *[F.sum(name).alias(name) for name in ("lines", "item_total", "odd_keys")],
            count_if(col("lines") > 1).alias("repeats"),
        )
        null_totals = {
            name: _sum_where(f"null_{name}", col("of_product") == 1)
            for name in lines.columns
        }
        order_totals = {
            "lines": _sum_where("lines"),
            "odd_keys": _sum_where("odd_keys"),
            "repeated_positions": _sum_where("repeats"),
            "repeated_keys": _sum_where("repeats", isnotnull("order_id")),
        }
        (fk_counts, null_counts), (orders, counts) = run_in_parallel(
            lines.sparkSession,
            partial(materialize_observing, fk_counts, **null_totals),
            partial(materialize_observing, orders, **order_totals),
        )
        # Duplicate positions give the duplicate key count only if every key matches its order id and line number.
        if counts.pop("odd_keys"):
            counts["repeated_keys"] = checks.check_unique(
                lines, "order_item_id"
            ).count()
        return cls(fk_counts, orders, null_counts, **counts)

    def column_results(self, relation: str) -> dict[Check, int]:
        null_failures = {
            Check(relation, "not_null", name): self.nulls[name]
            for name in REQUIRED_COLUMNS[relation]
        }
        return {
            **null_failures,
            Check(relation, "unique", "order_item_id"): self.repeated_keys,
        }


# Maps a subset of ``FOREIGN_KEYS`` to DataFrames with the key column and a ``lines`` count of child rows.
_ForeignKeyRefs = Mapping[tuple[str, str], DataFrame]


def _run_raw_checks(models: Models) -> list[DataFrame]:
    flagged = models.raw_orders.select("order_id", has_invalid_header().alias("is_bad"))
    return [
        _run_keyed_checks(
            ["raw_orders"],
            flagged,
            {},
            {Check("raw_orders", "raw_contract"): count_if("is_bad")},
        )
    ]


def _run_dimension_checks(models: Models, fk_refs: _ForeignKeyRefs) -> list[DataFrame]:
    dimensions = models.by_origin(["stg_customers", "dim_customer", "dim_product"])
    return [
        _run_keyed_checks(relations, models[origin], fk_refs)
        for origin, relations in dimensions.items()
    ]


def _run_order_and_line_checks(models: Models) -> list[DataFrame]:
    """Check orders, lines and their dimensions. A mart that is a projection of its staging model is not rescanned."""
    spark = models.raw_orders.sparkSession
    flagged_orders = models.stg_orders.select(
        *ORDER_FACT_COLUMNS,
        "customer_name",
        has_no_items("order_items").alias("no_items"),
        invalid_item_count("order_items").alias("bad_items"),
        item_count("order_items").alias("item_count"),
        when(isnotnull("order_items"), True).alias("order_items"),
    )
    source_orders, source_items = checks.source_count_aggregates(col("item_count"))
    (staged_orders, source_counts), staged_line_stats, _ = run_in_parallel(
        spark,
        lambda: materialize_observing(
            flagged_orders, orders=source_orders, items=source_items
        ),
        lambda: _LineCensus.of(models.stg_order_items),
        lambda: models.prepared("stg_customers", "dim_product"),
    )
    orders_are_staged = models.origin("fct_orders") == "stg_orders"
    lines_are_staged = models.origin("fct_order_items") == "stg_order_items"
    orders = marts.fct_orders(staged_orders) if orders_are_staged else models.fct_orders
    line_stats = (
        staged_line_stats
        if lines_are_staged
        else _LineCensus.of(models.fct_order_items)
    )

    item_rules = {
        Check("stg_orders", "items_are_arrays"): count_if("no_items"),
        Check("stg_orders", "item_contract"): F.sum("bad_items"),
    }
    line_failures = {
        **staged_line_stats.column_results("stg_order_items"),
        **line_stats.column_results("fct_order_items"),
        Check("fct_order_items", "order_item_grain"): line_stats.repeated_positions,
    }
    row_counts = create_local_dataframe(
        spark,
        [(source_counts["orders"], source_counts["items"], line_stats.lines)],
        "source_orders long, source_items long, lines long",
    )
    reconciliation = checks.reconcile_counts(
        row_counts, orders, row_counts, col("lines")
    )
    orders_with_totals = lookup_join(orders, line_stats.orders, ["order_id"])
    fk_refs = {
        ("fct_orders", "customer_id"): orders.withColumn("lines", lit(1)),
        ("fct_order_items", "order_id"): line_stats.orders,
        ("fct_order_items", "customer_id"): line_stats.uses.withColumnRenamed(
            "customer", "customer_id"
        ),
        ("fct_order_items", "product_id"): line_stats.uses.withColumnRenamed(
            "product", "product_id"
        ),
    }
    if orders_are_staged:
        order_results = [
            _run_keyed_checks(
                ["stg_orders", "fct_orders"], staged_orders, fk_refs, item_rules
            )
        ]
    else:
        order_results = [
            _run_keyed_checks(["stg_orders"], staged_orders, {}, item_rules),
            _run_keyed_checks(["fct_orders"], orders, fk_refs),
        ]
    return [
        *order_results,
        *_run_dimension_checks(models, fk_refs),
        create_local_dataframe(
            spark,
            [(*check, failures) for check, failures in line_failures.items()],
            _RESULTS_SCHEMA,
        ),
        _count_failures(
            orders_with_totals.filter(has_total_mismatch("order_total", "item_total")),
            Check("fct_orders", "order_totals"),
        ),
        _count_failures(
            reconciliation.filter("failed"), Check("raw_orders", "source_counts")
        ),
    ]


def _run_weekly_checks(models: Models) -> list[DataFrame]:
    weekly = models.agg_weekly_product
    weekly_checks = [
        Check(WEEKLY_VIEW, "weekly_grain"),
        Check(WEEKLY_VIEW, "weekly_results"),
    ]
    weekly_checks += [
        Check(relation, "accepted_values", column)
        for relation, column in ACCEPTED_VALUES
    ]
    return [
        _evaluate_rules(weekly, _not_null_rules(WEEKLY_VIEW)),
        _run_foreign_key_check(
            WEEKLY_VIEW,
            "product_id",
            weekly.withColumn("lines", lit(1)),
            models.dim_product,
        ),
        *(
            _count_failures(_select_failing_rows(models, check)[0], check)
            for check in weekly_checks
        ),
    ]


def _run_keyed_checks(
    relations: Sequence[str],
    rows: DataFrame,
    fk_refs: _ForeignKeyRefs,
    extra_rules: Mapping[Check, Column] | None = None,
) -> DataFrame:
    """Check relations that share the same ``rows`` in a single pass.

    Covers their required columns, their unique key, the ``fk_refs`` that reference that key, and any row-level
    ``extra_rules``. Those rules must ignore nulls, because the rows unioned in from ``fk_refs`` are null in the
    columns they read.
    """
    key, rules = UNIQUE_KEYS[relations[0]], dict(extra_rules or {})
    for relation in relations:
        rules |= _not_null_rules(relation, col("is_own"))
    children = {
        child: refs.select(key, col("lines").alias(child)).dropna(subset=[key])
        for (child, column), refs in fk_refs.items()
        if FOREIGN_KEYS[child, column] in relations
    }
    combined = union_all([rows.withColumn("is_own", lit(True)), *children.values()])
    per_key = combined.groupBy(key).agg(
        count("is_own").alias("n"),
        array(*rules.values()).alias("failures"),
        *[F.sum(child).alias(child) for child in children],
    )
    rule_totals = {
        check: F.sum(col("failures")[index]) for index, check in enumerate(rules)
    }
    is_duplicate = isnotnull(key) & (col("n") > 1)
    duplicate_counts = {
        Check(relation, "unique", key): count_if(is_duplicate) for relation in relations
    }
    orphan_counts = {
        Check(child, "relationships", key): _sum_where(child, col("n") == 0)
        for child in children
    }
    return _evaluate_rules(per_key, rule_totals | duplicate_counts | orphan_counts)


def _run_foreign_key_check(
    child: str, column: str, refs: DataFrame, parent: DataFrame
) -> DataFrame:
    """Count child rows with no parent. Each row of ``refs`` represents ``lines`` child rows."""
    combined = union_all(
        [
            refs.select(column, "lines"),
            parent.select(column, lit(True).alias("is_known")),
        ]
    )
    per_key = combined.groupBy(column).agg(
        F.sum("lines").alias("lines"), count("is_known").alias("parents")
    )
    orphans = per_key.filter(isnotnull(column) & (col("parents") == 0))
    return _evaluate_rules(
        orphans, {Check(child, "relationships", column): F.sum("lines")}
    )


def _list_null_violations(
    models: Models, origin: str, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the nulls in each relation's ``required_columns``, using one scan of their shared origin."""
    columns = dict.fromkeys(
        column for names in required_columns.values() for column in names
    )
    row_key = col(ROW_KEYS[origin]).cast("string").alias("row_key")
    json_columns = [
        when(col("column_name").isin(*names), _row_to_json(models[relation])).alias(
            relation
        )
        for relation, names in required_columns.items()
    ]
    null_rows = checks.check_not_null(models[origin], *columns)
    violations = null_rows.unpivot(
        ["column_name", row_key], json_columns, "relation", "offender"
    ).dropna(subset=["offender"])
    return with_literal_columns(violations, check_name="not_null")


def _select_failing_rows(
    models: Models, check: Check
) -> tuple[DataFrame, str, tuple[str, ...]]:
    """Return a check's failing rows, their key column, and any further columns that locate the failure.

    Order and line keys are counted in a separate job, as in :func:`repeated_keys`, but only once for a mart and its
    origin. The weekly metrics are recomputed once and shared by the summary and the violation report.
    """
    relation = check.relation
    column = check.column_name
    rows = models[relation]
    match check.check_name:
        case "unique":
            cache_key = check._replace(relation=models.origin(relation))
            return (
                models.stored(cache_key, partial(checks.check_unique, rows, column)),
                column,
                (),
            )
        case "relationships":
            orphans = checks.check_relationship(
                rows, column, models[FOREIGN_KEYS[relation, column]]
            )
            return lookup_join(rows, orphans, [column], "left_semi"), column, ()
        case "accepted_values":
            return (
                checks.check_accepted_values(
                    rows, column, ACCEPTED_VALUES[relation, column]
                ),
                column,
                (),
            )
        case "raw_contract":
            return checks.check_raw_contract(rows), "order_id", ()
        case "source_counts":
            counts = checks.check_source_counts(
                models.stg_orders, models.fct_orders, models.fct_order_items
            )
            return counts.filter("failed"), "entity", ()
        case "items_are_arrays":
            return checks.check_items_are_arrays(rows), "order_id", ()
        case "item_contract":
            return checks.check_item_contract(rows), "order_id", ("line_number",)
        case "order_item_grain":
            return (
                materialize(checks.check_order_item_grain(rows)),
                "order_id",
                ("line_number",),
            )
        case "order_totals":
            return (
                checks.check_order_totals(rows, models.fct_order_items),
                "order_id",
                (),
            )
        case "weekly_grain":
            return checks.check_weekly_grain(rows), "product_id", ("week_start",)
        case "weekly_results":
            mismatches = models.stored(
                check,
                partial(checks.check_weekly_results, models.fct_order_items, rows),
            )
            return mismatches, "product_id", ("week_start",)
    raise ValueError(f"No such check: {check}")


def _row_to_json(rows: DataFrame) -> Column:
    return to_json(struct(*rows.columns), {"ignoreNullFields": "false"})


def _not_null_rules(
    relation: str, condition: Column | bool = True
) -> dict[Check, Column]:
    columns = REQUIRED_COLUMNS[relation]
    return {
        Check(relation, "not_null", column): count_if(isnull(column) & condition)
        for column in columns
    }


def _sum_where(column: str, condition: Column | bool = True) -> Column:
    return coalesce(F.sum(when(lit(condition), col(column))), lit(0))


def _count_failures(violations: DataFrame, check: Check) -> DataFrame:
    return _evaluate_rules(violations, {check: count("*")})


def _evaluate_rules(rows: DataFrame, rules: Mapping[Check, Column]) -> DataFrame:
    """Return one summary row per rule. Each rule is an aggregate expression that counts failures."""
    return rows.agg(_build_results_array(rules).alias("results")).select(
        inline("results")
    )


def _build_results_array(rules: Mapping[Check, Column]) -> Column:
    def build_result(check: Check, failures: Column) -> Column:
        labels = [lit(value).alias(name) for name, value in check._asdict().items()]
        return struct(*labels, coalesce(failures, lit(0)).alias("failures"))

    return array(*starmap(build_result, rules.items()))
