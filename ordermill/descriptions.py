"""Relation and column descriptions, stored as comments in the catalog."""

RELATION_DESCRIPTIONS = {
    "raw_orders": "The live order export, all text and exactly as delivered. Each load replaces it whole.",
    "stg_orders": "A typed row for each raw row. What can't be read is null here and fails a data check.",
    "stg_customers": "Each customer as their most recent order describes them, contacts cleaned.",
    "stg_order_items": "A typed line for each element of each order's item list.",
    "dim_customer": "Customers with their current name and contacts. Earlier values are overwritten.",
    "dim_product": "Product codes with their current name. Prices vary by sale and are in fct_order_items.",
    "fct_orders": "Order headers. Joining them to their lines repeats order_total, so sum it before that.",
    "fct_order_items": "Order lines, one for each position in an order's item list.",
    "agg_weekly_product": "Sales per week and product that sold in it, with each week's top sellers marked.",
}

COLUMN_DESCRIPTIONS = {
    "customer_id": "The shop's number for the customer.",
    "customer_name": "The customer's name, without surrounding spaces.",
    "customer_phone": "Phone number without quotes or padding; null where the shop wrote a placeholder.",
    "customer_email": "Email address in lower case; null where it isn't shaped like one.",
    "order_id": "The shop's number for the order.",
    "order_date": "The day on which the order was placed.",
    "order_total": "The amount on the order header, in the shop's one currency.",
    "order_items": "The item list as parsed JSON; null unless the text is exactly one JSON value.",
    "items_text": "The item list as delivered.",
    "order_item_id": "order_id:line_number. It can name another product after the next load.",
    "line_number": "Position in the order's item list, counted from 0.",
    "product_id": "The shop's product code. Case matters.",
    "product_name": "The name on the product's most recent order line.",
    "quantity": "Units on the line.",
    "unit_price": "What was paid for one unit on this line.",
    "line_revenue": "quantity * unit_price, exact to the cent.",
    "week_start": "The Monday that begins the week.",
    "units_sold": "Units of the product sold in the week.",
    "order_count": "Orders of the week that hold the product. Adding it across products counts orders twice.",
    "revenue": "The product's line revenue in the week.",
    "is_top_seller": "1 if no product earned more in the week, so ties give several; otherwise 0.",
}

# Overrides for columns whose meaning differs in a specific relation.
COLUMN_DESCRIPTION_OVERRIDES = {
    ("stg_orders", "customer_phone"): "Phone number as delivered.",
    ("stg_orders", "customer_email"): "Email address as delivered.",
    ("stg_order_items", "product_name"): "The name that this line gives the product.",
}


def describe_column(relation: str, column: str) -> str:
    """Return the catalog comment for a column."""
    if relation == "raw_orders":
        return f"The export's {column} field, unchanged."
    return COLUMN_DESCRIPTION_OVERRIDES.get(
        (relation, column), COLUMN_DESCRIPTIONS[column]
    )
