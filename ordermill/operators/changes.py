"""Change detection between two snapshots.

Most rows are identical in both snapshots, so rows are compared by hash first. Only rows that differ are compared in
full, and the item lists of unchanged orders are neither shuffled nor parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    equal_null,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from ordermill.frames import (
    join_null_safe,
    with_literal_columns,
    lookup_join,
    union_all,
)
from ordermill.functions.items import item_codes, item_texts
from ordermill.functions.periods import week_start
from ordermill.functions.text import (
    sha256_digest,
    parse_iso_date,
    to_id,
    to_money,
    to_quantity,
    trim_to_null,
)
from ordermill.operators.staging import CUSTOMER_ATTRIBUTES, line_key, stg_orders
from ordermill.operators.weekly import WEEKLY_KEY, flag_top_sellers
from ordermill.schema import RAW_COLUMNS, REVENUE_SUM
from ordermill.sources.scratch import materialize


def snapshot_diff(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` orders, with the fields that differ for changed orders.

    Rows are grouped by parsed order id and compared as exact strings. Rows with an unparseable id are ignored.
    """
    rows = (
        _union_snapshots(prior, current)
        .withColumn("typed_id", to_id("order_id"))
        .filter(col("typed_id").isNotNull())
    )
    versions = rows.groupBy("typed_id", sha256_digest(*RAW_COLUMNS)).agg(
        *_row_counts_per_snapshot()
    )
    orders = versions.groupBy("typed_id").agg(
        F.sum("prior_rows").alias("prior_rows"),
        F.sum("current_rows").alias("current_rows"),
        bool_or(col("prior_rows") != col("current_rows")).alias("differs"),
    )
    change_kind = (
        when(col("prior_rows") == 0, "added")
        .when(col("current_rows") == 0, "removed")
        .otherwise("changed")
    )
    order_diffs = materialize(
        orders.filter("differs").withColumn("change_kind", change_kind)
    )

    changed_ids = order_diffs.filter(col("change_kind") == "changed").select("typed_id")
    changed_fields = _changed_fields(
        lookup_join(rows, changed_ids, ["typed_id"], "left_semi")
    )
    return order_diffs.join(changed_fields, "typed_id", "left").select(
        col("typed_id").alias("order_id"),
        "change_kind",
        "prior_rows",
        "current_rows",
        "changed_fields",
    )


def withdrawn_orders(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the prior snapshot's raw rows whose parsed order id is missing from the current snapshot."""
    typed_id = to_id("order_id").alias("typed_id")
    ids = (
        _union_snapshots(prior, current)
        .groupBy(typed_id)
        .agg(bool_or("is_current").alias("remains"))
    )
    removed_ids = materialize(ids.filter(~col("remains")))
    return lookup_join(
        prior.select("*", typed_id), removed_ids, ["typed_id"], "left_semi"
    ).drop("typed_id")


def changed_weeks(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the weeks whose raw rows differ between the snapshots, including the null week."""
    week = week_start(parse_iso_date("order_date")).alias("week_start")
    versions = (
        _union_snapshots(prior, current)
        .groupBy(week, sha256_digest(*RAW_COLUMNS))
        .agg(*_row_counts_per_snapshot())
    )
    return (
        versions.filter(col("prior_rows") != col("current_rows"))
        .select("week_start")
        .distinct()
    )


def weekly_restatement(
    prior_revenue: DataFrame, current_revenue: DataFrame
) -> DataFrame:
    """Return previously reported weeks whose product revenue changed, with prior and current totals and top sellers.

    Both inputs must have ``revenue`` per week and product.
    """
    before = prior_revenue.select(
        *WEEKLY_KEY, col("revenue").alias("prior_revenue"), lit(True).alias("was_sold")
    )
    after = current_revenue.select(*WEEKLY_KEY, "revenue", lit(True).alias("is_sold"))
    joined = materialize(
        before.join(after, list(WEEKLY_KEY), "full").filter(
            col("week_start").isNotNull()
        )
    )
    joined = flag_top_sellers(joined, {"led": "prior_revenue", "leads": "revenue"})

    def sum_revenue(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)).cast(REVENUE_SUM).alias(column)

    def collect_top_sellers(flag_column: str) -> Column:
        return array_join(
            sort_array(collect_list(when(col(flag_column) == 1, col("product_id")))),
            "|",
        )

    is_unchanged = equal_null("was_sold", "is_sold") & equal_null(
        "prior_revenue", "revenue"
    )
    weeks = joined.groupBy("week_start").agg(
        count_if(~is_unchanged).alias("changed_products"),
        sum_revenue("prior_revenue"),
        sum_revenue("revenue"),
        collect_top_sellers("led").alias("prior_leaders"),
        collect_top_sellers("leads").alias("leaders"),
        bool_or("was_sold").alias("was_reported"),
    )
    restated = weeks.filter(col("was_reported") & (col("changed_products") > 0)).drop(
        "was_reported"
    )
    return restated.withColumn("leader_changed", col("prior_leaders") != col("leaders"))


def line_key_drift(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return line keys that now map to a different product, flagging those whose order's lines were only reordered.

    Only orders with exactly one row in each snapshot are considered, since other keys are already ambiguous.
    """
    rows = _union_snapshots(prior, current).withColumn("typed_id", to_id("order_id"))
    versions = rows.groupBy("typed_id", sha256_digest("order_items")).agg(
        *_row_counts_per_snapshot()
    )
    is_rewritten = (
        (count("*") == 2) & (F.sum("prior_rows") == 1) & (F.sum("current_rows") == 1)
    )
    rewritten = (
        versions.groupBy("typed_id")
        .agg(is_rewritten.alias("rewritten"))
        .filter("rewritten")
    )
    orders = stg_orders(
        lookup_join(
            rows, materialize(rewritten.select("typed_id")), ["typed_id"], "left_semi"
        )
    )

    def parse_line(code: Column, item: Column) -> Column:
        return struct(
            trim_to_null(code).alias("product_id"),
            to_quantity(item["quantity"]),
            to_money(item["price"]),
        )

    lines = zip_with(
        item_codes("order_items", "items_text"),
        item_texts("order_items", "quantity", "price"),
        parse_line,
    )
    order_pairs = (
        orders.select("order_id", "is_current", lines.alias("lines"))
        .groupBy("order_id")
        .agg(
            F.max(when(~col("is_current"), col("lines"))).alias("before"),
            F.max(when(col("is_current"), col("lines"))).alias("after"),
        )
        .withColumn("only_reordered", sort_array("before") == sort_array("after"))
    )
    line_pairs = order_pairs.select(
        "order_id",
        "only_reordered",
        posexplode(arrays_zip("before", "after")).alias("line_number", "line"),
    )
    before = col("line.before")
    after = col("line.after")
    has_drifted = (
        before.isNotNull()
        & after.isNotNull()
        & ~before["product_id"].eqNullSafe(after["product_id"])
    )
    return line_pairs.filter(has_drifted).select(
        line_key().alias("order_item_id"),
        before["product_id"].alias("prior_product_id"),
        after["product_id"].alias("product_id"),
        "only_reordered",
    )


def customer_changes(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return each customer with the ``merge_action`` needed to sync the existing dimension with the rebuilt one.

    Attributes hold the new values, or the old values for a ``delete``. The join on ``customer_id`` is null-safe.
    """
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    joined = join_null_safe(
        existing.select("customer_id", attributes.alias("old")),
        rebuilt.select("customer_id", attributes.alias("new")),
        ["customer_id"],
        "full",
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("keep")
    )
    return joined.select(
        "customer_id",
        *[coalesce(new, old)[name].alias(name) for name in CUSTOMER_ATTRIBUTES],
        action.alias("merge_action"),
    )


def _union_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    return union_all(
        [
            with_literal_columns(prior, is_current=False),
            with_literal_columns(current, is_current=True),
        ]
    )


def _row_counts_per_snapshot() -> list[Column]:
    return [
        count_if(~col("is_current")).alias("prior_rows"),
        count_if("is_current").alias("current_rows"),
    ]


def _changed_fields(rows: DataFrame) -> DataFrame:
    """For each order, list the columns with a value that appears in only one snapshot, in schema order."""
    digests = rows.withColumns({name: sha256_digest(name) for name in RAW_COLUMNS})
    unpivoted = digests.unpivot(
        ["typed_id", "is_current"], list(RAW_COLUMNS), "field", "digest"
    )
    field_values = unpivoted.groupBy("typed_id", "field", "digest").agg(
        (bool_and("is_current") == bool_or("is_current")).alias("one_sided")
    )
    changed_names = [
        when(bool_or(col("one_sided") & (col("field") == name)), name)
        for name in RAW_COLUMNS
    ]
    return field_values.groupBy("typed_id").agg(
        concat_ws(",", *changed_names).alias("changed_fields")
    )
