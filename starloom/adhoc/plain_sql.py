"""What the one-step queries return, as DuckDB SQL over the extracts. The tests compare the two."""

from starloom.plans.plain_sql import LATEST_CUSTOMER_MOVES
from starloom.reports.plain_sql import (
    ACCOUNTS,
    DEALS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    sum_money_sql,
)
from starloom.sources.schemas import EXTRACTS

ACCOUNT_DIRECTORY = """
select customer_id as account, customer_unique_id as buyer, customer_city as city, customer_state as state
from shop_customers
"""
PAYMENTS_ON_TERMS = "select * from order_payments where payment_type = 'credit_card' and payment_installments = 1"
ITEMS_MISSING_AN_ID = (
    "select * from order_items where product_id is null or seller_id is null"
)
DATED_PRODUCT_CHANGES = (
    "select * from product_changes where change_date != date '9999-12-31'"
)
DEALS_WITHOUT_SPARSE_COLUMNS = """
select * exclude (has_company, has_gtin, average_stock, declared_product_catalog_size) from closed_deals
"""
CUSTOMER_LOCATIONS = "select distinct customer_zip_code_prefix, customer_city, customer_state from shop_customers"
AMOUNTS_PAID = "select order_id, payment_value from order_payments group by 1, 2"
FIRST_ORDERS = "select * from shop_orders order by order_purchase_timestamp nulls last, order_id limit 5"
DEAREST_ITEMS = "select * from order_items where price is not null order by price desc, order_id, order_item_id limit 5"

EXTRACT_SIZES = " union all ".join(
    f"select '{t}' as table_name, count(*) as row_count from {t}" for t in EXTRACTS
)
DELIVERIES_BY_STATUS = f"""
select order_status, count(*) as order_count, count(order_delivered_customer_date) as arrived_count
from {ORDERS} group by 1
"""
BUYERS_BY_STATE = """
select customer_state, count(distinct customer_unique_id) as buyer_count from shop_customers group by 1
"""
PAID_BY_ORDER = f"select order_id, {sum_money_sql('payment_value')} as paid_total from {PAYMENTS} group by 1"
DUE_BY_ORDER = f"""
select order_id, count(*) as item_count, {sum_money_sql("price")} as price_total, {sum_money_sql("freight_value")} as freight_total
from {ITEMS} group by 1
"""
MEAN_PRICES_BY_SELLER = f"""
select seller_id,
       sum(round(price * 100)) / (100 * count(price)) as avg_price,
       sum(round(freight_value * 100)) / (100 * count(freight_value)) as avg_freight_value
from {ITEMS} group by 1
"""

ITEMS_WITH_ORDERS = "select * from order_items join shop_orders using (order_id)"
ACCOUNTS_NEAR_SELLERS = f"""
select customer_id, customer_zip_code_prefix, customer_city, customer_state, count(*) as seller_count
from {ACCOUNTS} join sellers
  on customer_zip_code_prefix = seller_zip_code_prefix and customer_city = seller_city and customer_state = seller_state
group by all
"""
LEADS_WITH_WINS = f"""
select l.*, seller_id, won_date, if(d.mql_id is null, 'left_only', 'both') as match_tag
from marketing_leads l left join {DEALS} d on l.mql_id = d.mql_id
"""
UNITS_BY_PRODUCT = f"""
select p.product_id, count(order_id) as units, product_category_name, if(units = 0, 'right_only', 'both') as match_tag
from {ITEMS} i right join products p on i.product_id = p.product_id group by 1, 3
"""
DESCRIBED_ITEMS = f"""
select order_id, order_item_id, order_status, seller_state, customer_state,
       product_category_name_english as category, price
from {ITEMS} join {ORDERS} using (order_id) join {ACCOUNTS} using (customer_id) join sellers using (seller_id)
  join products using (product_id) join category_translation using (product_category_name)
"""
DUE_AND_PAID = f"select * from ({DUE_BY_ORDER}) join ({PAID_BY_ORDER}) using (order_id)"

_PURCHASES = f"(select order_purchase_timestamp as bought from {ORDERS})"
ORDERS_BY_DAY = f"""
select year(bought)::int as purchase_year, quarter(bought)::int as purchase_quarter,
       month(bought)::int as purchase_month, day(bought)::int as purchase_day, count(*) as order_count
from {_PURCHASES} group by all
"""
ORDERS_BY_WEEKDAY_NUMBER = f"""
select year(bought)::int as purchase_year, dayofweek(bought)::int as purchase_dow, count(*) as order_count
from {_PURCHASES} group by all
"""
ORDERS_BY_MONTH_NAME = f"""
select month(bought)::int as purchase_month, strftime(bought, '%b') as purchase_month_name, count(*) as order_count
from {_PURCHASES} group by all
"""
ORDERS_BY_DAY_NAME = f"""
select strftime(bought, '%a') as purchase_day_name, count(*) as order_count from {_PURCHASES} group by all
"""
SHIPPING_DEADLINES = """
select order_id, order_item_id::varchar as item_label, shipping_limit_date::date as deadline,
       strftime(shipping_limit_date, '%m/%d/%Y') as deadline_text, shipping_limit_date::date as deadline_parsed
from order_items
"""
STAMPED_SELLERS = "select *, date '2016-01-01' as loaded_on from sellers"

LOAD_PAYMENTS = "select * from order_payments"
KEEP_LOCATED_SELLERS = """
select * from sellers where seller_zip_code_prefix is not null and seller_city is not null and seller_state is not null
"""
QUEUE_OPEN_ORDERS = """
select distinct order_id, order_status, null::varchar as agent, 'pending' as follow_up
from shop_orders where order_delivered_customer_date is null
"""
ADD_LEAD_OWNER = "select *, 'Unknown' as owner from marketing_leads"
TIDY_LEAD_ORIGINS = (
    "select * replace (lower(trim(origin, ' ')) as origin) from marketing_leads"
)
CLEAR_CANCELED_DELIVERIES = """
select * replace (
    if(order_status = 'canceled', null, order_delivered_carrier_date) as order_delivered_carrier_date,
    if(order_status = 'canceled', null, order_delivered_customer_date) as order_delivered_customer_date)
from shop_orders
"""
REHOUSE_ACCOUNTS = f"""
select a.* replace (if(moved_on is null, customer_city, new_city) as customer_city)
from shop_customers a left join ({LATEST_CUSTOMER_MOVES}) using (customer_id)
"""
