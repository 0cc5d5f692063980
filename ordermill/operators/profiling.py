"""Data profiling of a raw snapshot, for use before any mart exists and as control metrics for a build.

Unless a function says otherwise, IDs and product codes are compared as raw strings, so ``7`` and ``007``
differ. That is what makes a discrepancy with the marts informative.
"""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from ordermill.frames import (
    filter_without_pushdown,
    drop_null_rows,
    with_literal_columns,
    create_local_dataframe,
    combine_aggregates,
    union_all,
)
from ordermill.functions.contacts import clean_email, clean_phone
from ordermill.functions.items import (
    array_sum,
    item_codes,
    item_count,
    item_texts,
    row_item_total,
)
from ordermill.functions.periods import week_start
from ordermill.functions.rules import has_total_mismatch
from ordermill.functions.text import (
    sha256_digest,
    parse_iso_date,
    to_money,
    to_quantity,
    trim_to_null,
)
from ordermill.operators.checks import check_order_totals
from ordermill.operators.staging import explode_items, parse_items, stg_orders
from ordermill.operators.weekly import WEEKLY_KEY, filter_top_sellers
from ordermill.schema import QUANTITY_SUM, RAW_COLUMNS, REVENUE_SUM
from ordermill.sources.scratch import materialize

ZERO_TOLERANCE = Decimal(0)

# Strings at least as long as a digest are grouped by their digest to avoid shuffling whole item lists.
DIGEST_BYTES = 32

CONTROL_PROFILES = ("control_figures", "control_winning_weeks", "control_example_week")


def profile_overview(raw: DataFrame) -> DataFrame:
    """Return a single row with the row, order and customer counts and the range of valid dates."""
    return raw.withColumn("order_date", parse_iso_date("order_date")).agg(
        count("*").alias("source_rows"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def profile_invalid_emails(raw: DataFrame) -> DataFrame:
    """Return a single-row count of raw rows without a valid email."""
    return raw.agg(_count_invalid_emails())


def profile_total_mismatches(raw: DataFrame) -> DataFrame:
    """Return a single-row count of raw rows whose total isn't within a cent of the line sum for their raw ID."""
    return _count_total_mismatches(raw, _parse_raw_lines(raw))


def profile_top_phones(raw: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent raw phone values to expose placeholders. Ties sort by ascending value."""
    counts = raw.groupBy("customer_phone").agg(count("*").alias("records"))
    entry = struct((-col("records")).alias("rarity"), "customer_phone", "records")
    ranking = (
        counts.orderBy(entry)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return ranking.select(posexplode("entries")).select(
        (col("pos") + 1).alias("place"), "col.customer_phone", "col.records"
    )


def profile_products(raw: DataFrame) -> DataFrame:
    """Count lines and distinct prices per product code and name to expose renames and price drift."""
    return _summarize_products(_parse_raw_lines(raw))


def profile_winning_weeks(raw: DataFrame) -> DataFrame:
    """Count the weeks in which each product code had the highest revenue. Ties count for every tied product."""
    return _count_top_seller_weeks(_aggregate_weekly_revenue(_parse_raw_lines(raw)))


def build_source_profiles(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the profiles above by name, parsing once. Single-row profiles are combined as ``profile_source``."""
    lines = materialize(_parse_raw_lines(raw))
    metrics = (
        profile_overview(raw),
        profile_invalid_emails(raw),
        _count_total_mismatches(raw, lines),
    )
    return {
        "profile_source": combine_aggregates(*metrics),
        "profile_top_phones": profile_top_phones(raw),
        "profile_products": _summarize_products(lines),
        "profile_winning_weeks": _count_top_seller_weeks(
            _aggregate_weekly_revenue(lines)
        ),
    }


def profile_exact_mismatches(raw: DataFrame) -> DataFrame:
    """Return a single-row count of raw rows whose total isn't exactly the sum of their own items."""
    return stg_orders(raw).agg(_count_exact_total_mismatches())


def profile_repeated_products(raw: DataFrame) -> DataFrame:
    """Return a single-row count of raw rows that contain a duplicate product code."""
    return _with_product_codes(parse_items(raw)).agg(_count_duplicate_product_orders())


def profile_tied_weeks(raw: DataFrame) -> DataFrame:
    """Return a single-row count of weeks in which several product codes tie for the highest revenue."""
    return _compute_weekly_metrics(
        _aggregate_weekly_revenue(_parse_raw_lines(raw))
    ).select("tied_weeks")


def profile_snapshot(raw: DataFrame) -> DataFrame:
    """Return all control metrics of a snapshot in a single row."""
    return _compute_control_metrics(
        raw, materialize(_aggregate_weekly_revenue(_parse_raw_lines(raw)))
    )


def build_control_profiles(raw: DataFrame, week: date) -> dict[str, DataFrame]:
    """Build the ``CONTROL_PROFILES``: :func:`profile_snapshot`, top-seller weeks and product revenue in ``week``."""
    revenue = materialize(_aggregate_weekly_revenue(_parse_raw_lines(raw)))
    example_week = revenue.filter(col("week_start") == week_start(lit(week))).dropna(
        subset=["product_id"]
    )
    return dict(
        zip(
            CONTROL_PROFILES,
            (
                materialize(_compute_control_metrics(raw, revenue)),
                _count_top_seller_weeks(revenue),
                example_week,
            ),
        )
    )


def exact_total_gaps(orders: DataFrame) -> DataFrame:
    """Return the staged orders whose total isn't exactly the sum of their own items, with the difference."""
    totals = orders.select(
        "order_id",
        "order_total",
        _order_items_total().cast(REVENUE_SUM).alias("item_total"),
    )
    return filter_without_pushdown(
        totals, has_total_mismatch("order_total", "item_total", ZERO_TOLERANCE)
    ).withColumns(
        {
            "gap": col("order_total") - col("item_total"),
            "within_tolerance": ~has_total_mismatch("order_total", "item_total"),
        }
    )


def repeated_product_orders(orders: DataFrame) -> DataFrame:
    """Return one row per staged order and trimmed product code that occurs more than once in it.

    Sorting each order's item array by code makes duplicates adjacent, which avoids a shuffle.
    """

    def to_sortable_struct(line: Column, position: Column) -> Column:
        return struct(
            trim_to_null(line["code"]).alias("code"),
            position.alias("position"),
            line["item"].alias("item"),
        )

    def code_at(index: Column) -> Column:
        return get("lines", index)["code"]

    codes = item_codes("order_items", "items_text")
    items = item_texts("order_items", "quantity", "price")
    lines = transform(
        arrays_zip(codes.alias("code"), items.alias("item")), to_sortable_struct
    )
    indexes = sequence(lit(0), array_size("lines"))
    boundaries = F.filter(
        indexes, lambda index: ~code_at(index).eqNullSafe(code_at(index - 1))
    )
    ends = F.slice("boundaries", 2, array_size("boundaries"))
    runs = zip_with(
        "boundaries", ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    duplicates = (
        orders.select(
            "order_id",
            sort_array(F.filter(lines, lambda line: line["code"].isNotNull())).alias(
                "lines"
            ),
        )
        .withColumn("boundaries", boundaries)
        .select(
            "order_id",
            explode(F.filter(runs, lambda run: array_size(run) > 1)).alias("run"),
        )
    )
    prices = array_compact(transform("run.item.price", to_money))
    return duplicates.select(
        "order_id",
        col("run.code")[0].alias("product_id"),
        array_size("run").cast("bigint").alias("lines"),
        col("run.position")[0].alias("first_line"),
        array_sum(transform("run.item.quantity", to_quantity), QUANTITY_SUM).alias(
            "units"
        ),
        array_size(array_distinct(prices)).cast("bigint").alias("distinct_prices"),
    )


def profile_columns(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and min/max length per raw column of each named snapshot."""
    unpivoted = union_all(
        with_literal_columns(
            raw.unpivot([], list(RAW_COLUMNS), "column_name", "text"), relation=relation
        )
        for relation, raw in snapshots.items()
    )
    text = col("text")
    category = (
        when(text.isNull(), "null")
        .when(trim(text) == "", "blank")
        .when(trim(text) != text, "padded")
    )
    value_key = when(octet_length(text) < DIGEST_BYTES, text.cast("binary")).otherwise(
        sha256_digest(text)
    )
    value_counts = unpivoted.groupBy(
        "relation",
        "column_name",
        category.alias("shape"),
        length(text).alias("length"),
        value_key,
    ).count()
    count_exprs = {
        "row_count": F.sum("count"),
        **{
            f"{kind}_rows": F.sum(when(col("shape") == kind, col("count")))
            for kind in ("null", "blank", "padded")
        },
        "distinct_values": count("length"),
    }
    profiles = value_counts.groupBy("relation", "column_name").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )
    column_keys = [
        (relation, column) for relation in snapshots for column in RAW_COLUMNS
    ]
    all_columns = create_local_dataframe(
        unpivoted.sparkSession, column_keys, "relation string, column_name string"
    )
    return all_columns.join(profiles, ["relation", "column_name"], "left").fillna(
        0, subset=list(count_exprs)
    )


def _compute_control_metrics(raw: DataFrame, revenue: DataFrame) -> DataFrame:
    overview = profile_overview(raw).toDF(
        "orders", "distinct_orders", "customers", "date_min", "date_max"
    )
    order_metrics = _with_product_codes(stg_orders(raw)).agg(
        coalesce(F.sum(item_count("order_items")), lit(0)).alias("line_items"),
        _count_exact_total_mismatches(),
        _count_duplicate_product_orders(),
        _count_invalid_emails(),
        count_if(clean_phone("customer_phone").isNull()).alias("phone_sentinels"),
    )
    product_count = revenue.agg(count_distinct("product_id").alias("products"))
    return combine_aggregates(
        overview, order_metrics, product_count, _compute_weekly_metrics(revenue)
    ).select(
        "orders",
        "distinct_orders",
        "customers",
        "products",
        "date_min",
        "date_max",
        "line_items",
        "monday_weeks",
        "week_product_rows",
        "tied_weeks",
        "exact_total_mismatches",
        "duplicate_product_orders",
        "invalid_emails",
        "phone_sentinels",
    )


def _parse_raw_lines(raw: DataFrame) -> DataFrame:
    """Return lines with typed dates and amounts, keeping the order ID, product code and name as raw strings."""
    return explode_items(
        parse_items(
            raw.withColumn("week_start", week_start(parse_iso_date("order_date")))
        )
    ).select(
        "order_id",
        "week_start",
        col("raw_product_id").alias("product_id"),
        col("raw_product_name").alias("product_name"),
        "unit_price",
        "line_revenue",
    )


def _count_total_mismatches(raw: DataFrame, lines: DataFrame) -> DataFrame:
    headers = raw.withColumn("order_total", to_money("order_total"))
    return check_order_totals(headers, lines).agg(
        count("*").alias("mismatching_orders")
    )


def _summarize_products(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id", "product_name").agg(
        count("*").alias("line_items"),
        count_distinct("unit_price").alias("distinct_prices"),
    )


def _count_top_seller_weeks(revenue: DataFrame) -> DataFrame:
    top_sellers = filter_top_sellers(drop_null_rows(revenue, *WEEKLY_KEY))
    return (
        top_sellers.groupBy("product_id")
        .agg(count("*").alias("weeks_as_top_seller"))
        .orderBy("product_id")
    )


def _with_product_codes(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "codes", array_compact(item_codes("order_items", "items_text"))
    )


def _order_items_total() -> Column:
    return row_item_total(item_texts("order_items", "quantity", "price"))


def _count_invalid_emails() -> Column:
    return count_if(clean_email("customer_email").isNull()).alias("invalid_emails")


def _count_exact_total_mismatches() -> Column:
    is_mismatch = has_total_mismatch(
        "order_total", _order_items_total(), ZERO_TOLERANCE
    )
    return count_if(is_mismatch).alias("exact_total_mismatches")


def _count_duplicate_product_orders() -> Column:
    has_duplicates = array_size("codes") > array_size(array_distinct("codes"))
    return count_if(has_duplicates).alias("duplicate_product_orders")


def _aggregate_weekly_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per week and product code. Either key may be null."""
    return lines.groupBy(*WEEKLY_KEY).agg(F.sum("line_revenue").alias("revenue"))


def _compute_weekly_metrics(revenue: DataFrame) -> DataFrame:
    revenue_counts = (
        drop_null_rows(revenue, *WEEKLY_KEY)
        .groupBy("week_start", "revenue")
        .agg(count("*").alias("codes"))
    )
    weeks = revenue_counts.groupBy("week_start").agg(
        F.sum("codes").alias("codes"), F.max(struct("revenue", "codes")).alias("top")
    )
    return weeks.agg(
        count("*").alias("monday_weeks"),
        coalesce(F.sum("codes"), lit(0)).alias("week_product_rows"),
        count_if(col("top.revenue").isNotNull() & (col("top.codes") > 1)).alias(
            "tied_weeks"
        ),
    )
