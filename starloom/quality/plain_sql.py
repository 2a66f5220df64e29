"""What the profiles, checks and audits return, as DuckDB SQL over the extracts. The tests compare the two."""

from collections.abc import Iterable

from starloom.reports.plain_sql import ACCOUNTS, ITEMS, ORDERS, PAYMENTS, sum_money_sql
from starloom.sources.schemas import BASE_TABLES, EXTRACTS, TEXT, max_length


def _union(queries: Iterable[str]) -> str:
    return " union all ".join(f"({query})" for query in queries)


_COLUMN_STATS = _union(
    f"""select '{table}' as table_name, '{column.name}' as column_name, {position} as column_position,
               '{column.dataType.simpleString().removesuffix("_ntz")}' as data_type, count(*) as row_count,
               {len(EXTRACTS[table].schema)} as column_count, count(*) filter ({column.name} is null) as null_count,
               count(distinct {column.name}) as distinct_count
        from {table}"""
    for table in BASE_TABLES
    for position, column in enumerate(EXTRACTS[table].schema, 1)
)
SOURCE_PROFILE = f"select * exclude (distinct_count) from ({_COLUMN_STATS})"
SOURCE_COLUMNS = f"select * exclude (column_count, null_count) from ({_COLUMN_STATS})"
SOURCE_SHAPES = (
    f"select distinct table_name, row_count, column_count from ({SOURCE_PROFILE})"
)
MISSING_VALUES = f"""
select table_name, column_name, null_count, null_count / row_count as null_share
from ({SOURCE_PROFILE}) where null_count > 0
"""

VALUE_COUNTS = _union(
    f"""select '{column}' as column_name, {column} as column_value, count(*) as row_count,
               row_number() over (order by count(*) desc, {column}) as frequency_rank
        from {table} where {column} is not null group by {column}"""
    for table, column in [
        ("shop_orders", "order_status"),
        ("order_payments", "payment_type"),
        ("shop_customers", "customer_state"),
        ("shop_customers", "customer_city"),
        ("products", "product_category_name"),
        ("marketing_leads", "origin"),
    ]
)

BAD_KEY_VALUES = _union(
    f"""select '{table}' as table_name, '{",".join(key)}' as key_columns, {" || '|' || ".join(key)} as key_value,
               count(*) as row_count
        from {table} group by key_value having row_count > 1 or key_value is null"""
    for table, key in [
        *((table, EXTRACTS[table].key) for table in BASE_TABLES),
        ("closed_deals", ["seller_id"]),
    ]
)

ORPHAN_FOREIGN_KEYS = _union(
    f"""select '{table}' as table_name, '{column}' as column_name, {column} as missing_value, count(*) as row_count
        from {table} anti join {target} using ({column}) where {column} is not null group by {column}"""
    for table, column, target in [
        ("shop_orders", "customer_id", "shop_customers"),
        ("order_items", "order_id", "shop_orders"),
        ("order_payments", "order_id", "shop_orders"),
        ("order_items", "product_id", "products"),
        ("order_items", "seller_id", "sellers"),
        ("closed_deals", "seller_id", "sellers"),
        ("products", "product_category_name", "category_translation"),
        ("closed_deals", "mql_id", "marketing_leads"),
    ]
)

TEXT_LIMITS = _union(
    f"""select '{table}' as table_name, '{column.name}' as column_name, {max_length(column.name)} as max_length,
               max(length({column.name}))::int as longest,
               count(*) filter (length({column.name}) > {max_length(column.name)}) as too_long_count,
               count(*) filter ({column.name} is null) as null_count,
               too_long_count = 0 and not (suffix('{column.name}', '_id') and null_count > 0) as ok
        from {table}"""
    for table in BASE_TABLES
    for column in EXTRACTS[table].schema
    if column.dataType == TEXT
)

_SOLD = "(from shop_orders join order_items using (order_id))"
_WITH_CUSTOMER = f"(from {_SOLD} join shop_customers using (customer_id))"
_WITH_SELLER = f"(from {_WITH_CUSTOMER} join sellers using (seller_id))"
JOIN_MATCHES = _union(
    f"select {step} as step, '{tag}' as match_tag, count(*) as row_count from {joined} using ({key})"
    for step, left, right, key in [
        (1, "shop_orders", "order_items", "order_id"),
        (2, _SOLD, "shop_customers", "customer_id"),
        (3, _WITH_CUSTOMER, "sellers", "seller_id"),
        (4, _WITH_SELLER, "order_payments", "order_id"),
        (5, "products", "category_translation", "product_category_name"),
        (6, "marketing_leads", "closed_deals", "mql_id"),
    ]
    for tag, joined in [
        ("both", f"{left} join {right}"),
        ("left_only", f"{left} anti join {right}"),
        ("right_only", f"{right} anti join {left}"),
    ]
)

STAGING_LOSSES = f"""
select case when o.order_id is null then 'no_order'
            when c.customer_id is null then 'no_customer'
            when s.seller_id is null then 'no_seller'
            when i.order_id not in (select order_id from order_payments) then 'no_payment'
            when p.product_id is null then 'no_product'
            when t.product_category_name is null then 'no_translation'
            when customer_zip_code_prefix || customer_city || customer_state
              || seller_zip_code_prefix || seller_city || seller_state is null then 'null_location'
            when i.order_id not in (select order_id from order_payments where columns(*) is not null)
              then 'null_payment'
            else 'loaded' end as outcome,
       count(*) as item_count, count(distinct i.order_id) as order_count, {sum_money_sql("price")} as price_total
from {ITEMS} i
  left join {ORDERS} o on o.order_id = i.order_id
  left join {ACCOUNTS} c on c.customer_id = o.customer_id
  left join sellers s on s.seller_id = i.seller_id
  left join products p on p.product_id = i.product_id
  left join category_translation t on t.product_category_name = p.product_category_name
group by 1
"""

UNBALANCED_ORDERS = f"""
with due as (select order_id, sum(round(100 * (coalesce(price, 0) + coalesce(freight_value, 0))))::bigint as due
             from {ITEMS} group by 1),
paid as (select order_id, sum(round(100 * coalesce(payment_value, 0)))::bigint as paid from {PAYMENTS} group by 1)
select order_id, coalesce(due, 0) as due_cents, coalesce(paid, 0) as paid_cents,
       paid_cents - due_cents as difference_cents,
       case when due is null then 'no_items' when paid is null then 'no_payments'
            when paid > due then 'overpaid' else 'underpaid' end as finding
from due full join paid using (order_id) where due is distinct from paid
"""

TIMELINE_FINDINGS = f"""
with steps as (select order_id, order_status, order_purchase_timestamp as bought, order_approved_at as approved,
                      order_delivered_carrier_date as shipped, order_delivered_customer_date as arrived from {ORDERS})
select order_id, 'no_purchase_time' as finding, null::bigint as gap_seconds from steps where bought is null
union all select order_id, 'delivered_without_time', null
  from steps where order_status = 'delivered' and arrived is null
union all select order_id, 'time_without_delivered', null
  from steps where order_status is distinct from 'delivered' and arrived is not null
union all select order_id, 'approved_before_purchase', date_sub('second', approved, bought)
  from steps where approved < bought
union all select order_id, 'carrier_before_approval', date_sub('second', shipped, approved)
  from steps where shipped < approved
union all select order_id, 'delivered_before_carrier', date_sub('second', arrived, shipped)
  from steps where arrived < shipped
"""
