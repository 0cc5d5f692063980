"""Weekly product report: units, orders and revenue per week (starting Monday), with top sellers flagged.

The report can be built in two ways. :func:`agg_weekly_product` reads the stored star schema.
:func:`build_weekly_report` reads staged lines and builds an intermediate *ledger*: the weekly metrics plus the state
needed to resolve product names and retract sales later. Incremental jobs persist that ledger.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr, struct, when

from ordermill.frames import drop_null_rows, join_null_safe
from ordermill.functions.ids import id_keys, id_from_keys
from ordermill.functions.periods import week_start
from ordermill.functions.rules import top_seller_flag
from ordermill.operators.marts import PRODUCT_DEDUP_ORDER
from ordermill.schema import QUANTITY_SUM, REVENUE_SUM
from ordermill.sources.scratch import materialize

WEEKLY_KEY = ("week_start", "product_id")
WEEKLY_COLUMNS = (
    *WEEKLY_KEY,
    "product_name",
    "units_sold",
    "order_count",
    "revenue",
    "is_top_seller",
)
WEEKLY_SCHEMA = (
    "week_start date, product_id string, product_name string, units_sold decimal(28,0), order_count bigint, "
    "revenue decimal(30,2), is_top_seller int"
)

# Defined as SQL strings so the catalog view can reuse them.
WEEKLY_METRICS_SQL = (
    "sum(quantity) AS units_sold",
    "count(DISTINCT order_id) AS order_count",
    "sum(line_revenue) AS revenue",
)

REVENUE_FLAG_MEASURES = {"is_top_seller": "revenue"}
LEDGER_SUM_COLUMNS = (
    "units_sold",
    "order_count",
    "revenue",
    "lines",
    "lines_with_units",
    "lines_with_revenue",
)


def flag_top_sellers(
    sales: DataFrame,
    measures: Mapping[str, str] = REVENUE_FLAG_MEASURES,
    period: str = "week_start",
) -> DataFrame:
    """Add a flag column per entry in ``measures``: 1 if the row has its period's maximum for that measure, else 0.

    A window function would shuffle all of a period's products into one task, so the per-period maximums are
    broadcast instead. The date range limits them to about half a million weeks. ``sales`` is scanned twice.
    """
    maximums = sales.groupBy(period).agg(
        struct(*[F.max(col).alias(flag) for flag, col in measures.items()]).alias(
            "_best"
        )
    )
    flags = {
        flag: top_seller_flag(col, F.col("_best")[flag])
        for flag, col in measures.items()
    }
    return (
        join_null_safe(sales, broadcast(maximums), [period], "left")
        .withColumns(flags)
        .drop("_best")
    )


def filter_top_sellers(
    sales: DataFrame, measure: str = "revenue", within: Sequence[str] = ("week_start",)
) -> DataFrame:
    """Return only the rows that :func:`flag_top_sellers` would flag, in a single pass.

    Spark applies the rank limit before and after the shuffle, so each task shuffles only its local top rows.
    """
    rank = F.rank().over(Window.partitionBy(*within).orderBy(desc(measure)))
    ranked = sales.filter(F.col(measure).isNotNull()).withColumn("_place", rank)
    return ranked.filter(F.col("_place") == 1).drop("_place")


def weekly_aggregates(order_count: Column | None = None) -> list[Column]:
    """Return the aggregate expressions for the report's metrics.

    For pre-aggregated rows with no orders in common, pass ``order_count``, the aggregate that totals their orders.
    """
    if order_count is None:
        return [expr(metric_sql) for metric_sql in WEEKLY_METRICS_SQL]
    return [
        F.sum("quantity").cast(QUANTITY_SUM).alias("units_sold"),
        order_count.alias("order_count"),
        F.sum("line_revenue").cast(REVENUE_SUM).alias("revenue"),
    ]


def subtotal_aggregates() -> list[Column]:
    """Return quantity and revenue sums, aliased to the column names that :func:`weekly_aggregates` expects."""
    return [F.sum(name).alias(name) for name in ("quantity", "line_revenue")]


def aggregate_weekly_sales(
    lines: DataFrame, *extra_aggregates: Column, per_order: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate units, distinct orders and revenue by week and product.

    Lines with a null date are grouped into one null week; lines with a null product are dropped. Order counts are
    not additive across products. Spark prunes any metrics that the caller doesn't select.

    The distinct count shuffles one row per product and order, carrying the aggregation buffer of every metric.
    To shuffle less, pass the aggregates those rows need as ``per_order``; ``extra_aggregates`` are then computed
    over their results.
    """
    product_lines = drop_null_rows(lines, "product_id").withColumn(
        "week_start", week_start("order_date")
    )
    if not per_order:
        return product_lines.groupBy(*WEEKLY_KEY).agg(
            *weekly_aggregates(), *extra_aggregates
        )
    # Group by product first so a sort-based aggregate emits runs of equal ids and names, which compress well.
    keys = ("product_id", "week_start")
    orders = (
        product_lines.withColumns(id_keys("order_id"))
        .groupBy(*keys, "long_id", "short_id")
        .agg(*subtotal_aggregates(), *per_order)
    )
    grouped = orders.withColumn("order_id", id_from_keys()).groupBy(*keys)
    sales = grouped.agg(*weekly_aggregates(count("order_id")), *extra_aggregates)
    return sales.select(*WEEKLY_KEY, *sales.columns[len(keys) :])


def aggregate_weekly_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate only revenue by week and product, which allows partial aggregation before the shuffle."""
    return aggregate_weekly_sales(lines).select(*WEEKLY_KEY, "revenue")


def compute_weekly_flags(lines: DataFrame) -> DataFrame:
    """Return the report's keys, revenue and top-seller flag, skipping the expensive order counts and product names."""
    return flag_top_sellers(materialize(aggregate_weekly_revenue(lines)))


def agg_weekly_product(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build the weekly report from the order line fact and the product dimension.

    Past weeks show the current product name. Products missing from the dimension are dropped before ranking.
    """
    product_sales = materialize(
        aggregate_weekly_sales(order_items).join(products, "product_id")
    )
    return flag_top_sellers(product_sales).select(*WEEKLY_COLUMNS)


def latest_line_aggregate() -> Column:
    """Return an aggregate that selects a group's latest line, which determines the product name."""
    return F.max(struct(*PRODUCT_DEDUP_ORDER)).alias("latest_line")


def build_weekly_ledger(lines: DataFrame) -> DataFrame:
    """Run :func:`aggregate_weekly_sales` on staged lines, adding each group's latest line and line counts."""
    count_columns = {
        "lines": "*",
        "lines_with_units": "quantity",
        "lines_with_revenue": "line_revenue",
    }
    counts = [count(column).alias(name) for name, column in count_columns.items()]
    # order_id is constant within an order and can't break ties, so omit it to avoid shuffling it twice.
    dedup_order = [name for name in PRODUCT_DEDUP_ORDER if name != "order_id"]
    latest_line_fields = [
        F.max(struct(*dedup_order))[name].alias(name) for name in dedup_order
    ]
    totals = [F.sum(name).alias(name) for name in count_columns]
    return aggregate_weekly_sales(
        lines,
        *totals,
        latest_line_aggregate(),
        per_order=[*counts, *latest_line_fields]
    )


def negate_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Return retractions for the given ledger rows by negating their additive columns."""
    return ledger.select(
        *WEEKLY_KEY, *[(-F.col(name)).alias(name) for name in LEDGER_SUM_COLUMNS]
    )


def sum_ledger_entries(entries: DataFrame) -> DataFrame:
    """Sum ledger rows by week and product, dropping groups with no remaining lines.

    Order counts are additive as long as each order is added and retracted in full. The line counts distinguish a
    sum that nets to zero from one with no non-null inputs left, which becomes null.
    """
    net = entries.groupBy(*WEEKLY_KEY).agg(
        *[F.sum(name).alias(name) for name in LEDGER_SUM_COLUMNS],
        F.max("latest_line").alias("latest_line")
    )
    return net.filter(F.col("lines") > 0).withColumns(
        {
            "units_sold": when(F.col("lines_with_units") > 0, F.col("units_sold")).cast(
                QUANTITY_SUM
            ),
            "revenue": when(F.col("lines_with_revenue") > 0, F.col("revenue")).cast(
                REVENUE_SUM
            ),
        }
    )


def build_report_from_ledger(flagged_ledger: DataFrame) -> DataFrame:
    """Build the report from a ledger with top sellers flagged. Each product has at most one row per week."""
    latest_line = F.max("latest_line").over(Window.partitionBy("product_id"))
    return flagged_ledger.withColumn(
        "product_name", latest_line["product_name"]
    ).select(*WEEKLY_COLUMNS)


def build_weekly_report(lines: DataFrame) -> DataFrame:
    """Build the report in one pass over staged lines, so the JSON is parsed once and no lines are materialized."""
    return build_report_from_ledger(
        flag_top_sellers(materialize(build_weekly_ledger(lines)))
    )
