"""DuckDB reference queries over the extracts, used in tests to verify each stream's final output."""

from starloom.plans.plain_sql import SOLD_ROWS
from starloom.reports.plain_sql import ACCOUNTS, DEALS, ORDERS, PAYMENTS, sum_money_sql

DISTINCT_ORDER_LINES = f"""
select distinct order_id, order_item_id, payment_sequential, customer_id, seller_id, price, freight_value,
       order_purchase_timestamp, payment_value, product_id
from ({SOLD_ROWS})
"""
CITY_REVENUE = f"""
select *, rank() over (order by revenue desc) as revenue_rank
from (select customer_city, customer_state, count(*) as payment_count, count(distinct order_id) as order_count,
             {sum_money_sql("payment_value")} as revenue
      from {PAYMENTS} join {ORDERS} using (order_id) join {ACCOUNTS} using (customer_id)
      where order_status = 'delivered' group by all)
"""
DAILY_ORDERS = f"""
select order_purchase_timestamp::date as purchase_date, order_status, count(*) as order_count,
       min(order_purchase_timestamp) as first_purchase, max(order_purchase_timestamp) as last_purchase
from {ORDERS} group by all
"""
LEAD_STATUS = f"""
select coalesce(l.mql_id, d.mql_id) as mql_id,
       case when d.mql_id is null then 'open' when l.mql_id is null then 'unmatched_deal' else 'won' end as lead_status,
       origin, first_contact_date, seller_id, won_date, (won_date::date - first_contact_date::date)::int as days_to_win
from marketing_leads l full join {DEALS} d on l.mql_id = d.mql_id
"""
