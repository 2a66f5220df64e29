"""Reference DuckDB queries over the extracts, used by the tests to verify the report results."""

from starloom.plans.plain_sql import (
    LATEST_CUSTOMER_MOVES,
    PRODUCT_STAGING_ROWS,
    PRODUCT_VERSIONS,
    SOLD_ROWS,
)
from starloom.sources.schemas import TRANSLATED_PRODUCT_FIELDS


def sum_money_sql(amount: str) -> str:
    """Return a SQL expression for the exact sum of a monetary amount, defaulting to 0 if there are no values."""
    return f"coalesce(sum(round({amount} * 100)), 0) / 100"


ORDERS = "(select distinct * from shop_orders)"
ITEMS = "(select distinct * from order_items)"
PAYMENTS = "(select distinct * from order_payments)"
ACCOUNTS = "(select distinct * from shop_customers)"
DEALS = "(select distinct * from closed_deals)"
CATEGORIES = f"(select product_id, product_category_name_english as category from ({PRODUCT_STAGING_ROWS}))"

_DELIVERED = f"""(
select *, order_purchase_timestamp as bought, date_trunc('month', order_purchase_timestamp)::date as purchase_month,
       (select {sum_money_sql("payment_value")} from {PAYMENTS} p where p.order_id = o.order_id) as order_value
from {ORDERS} o where order_status = 'delivered'
)"""

_DELIVERED_AMOUNTS = f"""(
select distinct order_id, payment_value, customer_unique_id, customer_city, customer_state from ({SOLD_ROWS})
where order_status = 'delivered' and order_delivered_customer_date is not null
)"""
CUSTOMER_ORDER_VALUE = f"""
select customer_unique_id, count(*) as total_orders_by_customers,
       sum(round(payment_value * 100)) / (100 * count(*)) as total_payment_by_customers, customer_city, customer_state
from {_DELIVERED_AMOUNTS} group by all
"""
TOP_CITIES_BY_REVENUE = f"""
select customer_city, customer_state, count(distinct order_id) as total_orders,
       {sum_money_sql("payment_value")} as total_customers_payment
from {_DELIVERED_AMOUNTS} group by all order by total_customers_payment desc, customer_city, customer_state limit 5
"""

MONTHLY_REVENUE = f"""
with months as (select purchase_month, count(*) as order_count, sum(round(order_value * 100)) as cents
                from {_DELIVERED} where bought is not null group by 1)
select purchase_month, order_count, cents / 100 as revenue, cents / (100 * order_count) as avg_order_value,
       (select sum(cents) / 100 from months e
        where year(e.purchase_month) = year(m.purchase_month) and e.purchase_month <= m.purchase_month)
         as year_to_date_revenue,
       cents / (select nullif(cents, 0) from months p where p.purchase_month + interval 1 month = m.purchase_month)
         as ratio_to_previous
from months m
"""
REVENUE_ROLLUP = f"""
select case grouping(purchase_year, customer_state, customer_city)
         when 0 then 'city' when 1 then 'state' when 3 then 'year' else 'total' end as rollup_level,
       purchase_year, customer_state, customer_city, count(*) as order_count,
       count(distinct customer_unique_id) as buyer_count, {sum_money_sql("order_value")} as revenue
from (select *, year(bought)::int as purchase_year from {_DELIVERED}) left join {ACCOUNTS} using (customer_id)
group by rollup (purchase_year, customer_state, customer_city)
"""
PAYMENT_MIX = f"""
select purchase_month, payment_type, payment_count, order_count, cents / 100 as paid_total,
       cents / nullif(sum(cents) over (partition by purchase_month), 0) as paid_share, avg_installments
from (select purchase_month, payment_type, count(*) as payment_count, count(distinct order_id) as order_count,
             coalesce(sum(round(payment_value * 100)), 0) as cents, avg(payment_installments) as avg_installments
      from {PAYMENTS} join {_DELIVERED} using (order_id) where bought is not null group by all)
"""
CITY_REVENUE_RESTATED = f"""
with orders as (select customer_city, if(moved_on is null, customer_city, new_city) as present_city, order_value
                from {_DELIVERED} join {ACCOUNTS} using (customer_id) left join ({LATEST_CUSTOMER_MOVES}) using (customer_id)),
loaded as (select customer_city, count(*) as orders, {sum_money_sql("order_value")} as revenue from orders group by 1),
present as (select present_city, count(*) as orders, {sum_money_sql("order_value")} as revenue from orders group by 1)
select coalesce(customer_city, present_city) as city,
       coalesce(loaded.orders, 0) as orders_as_loaded, coalesce(loaded.revenue, 0) as revenue_as_loaded,
       coalesce(present.orders, 0) as orders_as_present, coalesce(present.revenue, 0) as revenue_as_present
from loaded full join present on customer_city is not distinct from present_city
"""

CATEGORY_SALES_BY_QUARTER = f"""
select purchase_year, purchase_quarter, category, item_count, order_count, cents / 100 as item_revenue, freight_total,
       cents / nullif(sum(cents) over (partition by purchase_year, purchase_quarter), 0) as revenue_share
from (select year(bought)::int as purchase_year, quarter(bought)::int as purchase_quarter, category,
             count(*) as item_count, count(distinct order_id) as order_count,
             coalesce(sum(round(price * 100)), 0) as cents, {sum_money_sql("freight_value")} as freight_total
      from {ITEMS} join {_DELIVERED} using (order_id) left join {CATEGORIES} using (product_id)
      where bought is not null group by all)
"""
TOP_PRODUCTS_PER_CATEGORY = f"""
select category, row_number() over (partition by category order by item_revenue desc, product_id)::int as sales_rank,
       product_id, item_count, item_revenue
from (select category, product_id, count(*) as item_count, {sum_money_sql("price")} as item_revenue
      from {ITEMS} join {_DELIVERED} using (order_id) join {CATEGORIES} using (product_id) group by all)
qualify sales_rank <= 5
"""
CATEGORY_AFFINITY = f"""
with baskets as (select *, count(*) over (partition by category) as orders
                 from (select distinct order_id, category from order_items join {CATEGORIES} using (product_id)))
select a.category as category_a, b.category as category_b, count(*) as orders_both,
       a.orders as orders_a, b.orders as orders_b,
       (count(*) / a.orders) * ((select count(distinct order_id) from baskets) / b.orders) as lift
from baskets a join baskets b on a.order_id = b.order_id and a.category < b.category
group by a.category, b.category, a.orders, b.orders
"""

_ATTRIBUTES = ", ".join(TRANSLATED_PRODUCT_FIELDS)
_IN_ORDER = (
    "window in_order as (partition by product_id order by change_date, change_seq)"
)
_ALTERED = ", ".join(
    f"if({c} is distinct from lag({c}) over in_order, '{c}', null)"
    for c in TRANSLATED_PRODUCT_FIELDS
)
VERSION_LISTING = f"""
select product_id, (row_number() over in_order)::int as version_no, change_seq, change_date as rowstartdate,
       (lead(change_date) over in_order - change_date)::int as days_valid,
       if(version_no = 1, null, concat_ws(',', {_ALTERED})) as changed_columns
from ({PRODUCT_VERSIONS}) {_IN_ORDER} qualify count(*) over (partition by product_id) > 1
"""
COMPACT_HISTORY = f"""
with marked as (select *, attributes is distinct from lag(attributes) over in_order as opens_run
                from (select *, struct_pack({_ATTRIBUTES}) as attributes from ({PRODUCT_VERSIONS})) {_IN_ORDER}),
numbered as (select *, sum(opens_run::int) over in_order as run from marked {_IN_ORDER}),
runs as (select *, count(*) over (partition by product_id, run) as version_count from numbered qualify opens_run)
select product_id, change_seq, {_ATTRIBUTES}, if(lead(run) over in_order is null, 'Y', 'N') as current_flag,
       change_date::varchar as rowstartdate,
       coalesce((lead(change_date) over in_order)::varchar, '9999-12-31') as rowenddate, version_count
from runs {_IN_ORDER}
"""
SALES_BY_PRODUCT_VERSION = f"""
select order_id, order_item_id, i.product_id, price, order_purchase_timestamp::date as purchase_date,
       change_seq, product_category_name_english, product_weight_g
from {ITEMS} i join {ORDERS} using (order_id)
  left join ({PRODUCT_VERSIONS}) v on v.product_id = i.product_id and change_date <= order_purchase_timestamp::date
qualify row_number() over (partition by order_id, order_item_id order by change_date desc, change_seq desc) = 1
"""
CATALOG_MONTH_END = f"""
select month_end, product_category_name_english, count(*) as product_count, avg(product_weight_g) as avg_weight_g
from (select * from ({PRODUCT_VERSIONS})
        join (select last_day(date '2016-01-01' + to_months(n::int)) as month_end from range(36) months(n))
        on change_date <= month_end
      qualify row_number() over (partition by product_id, month_end order by change_date desc, change_seq desc) = 1)
group by all
"""

_BUYER_ORDERS = f"""(
select * from {_DELIVERED} join {ACCOUNTS} using (customer_id)
where bought is not null and customer_unique_id is not null
)"""
CUSTOMER_COHORTS = f"""
with firsts as (select customer_unique_id, min(purchase_month) as cohort_month from {_BUYER_ORDERS} group by 1),
sizes as (select cohort_month, count(*) as cohort_size from firsts group by 1)
select cohort_month, date_diff('month', cohort_month, purchase_month)::int as months_since,
       count(distinct customer_unique_id) as active_buyers, count(*) as order_count, cohort_size,
       active_buyers / cohort_size as retention
from {_BUYER_ORDERS} join firsts using (customer_unique_id) join sizes using (cohort_month)
group by cohort_month, purchase_month, cohort_size
"""
BUYER_ACTIVITY = f"""
select customer_unique_id, (max(max(bought::date)) over () - max(bought::date))::int as recency_days,
       count(*) as order_count, sum(round(order_value * 100))::bigint as spent_cents
from {_BUYER_ORDERS} group by 1
"""
CUSTOMER_RFM = f"""
select *, (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as recency_score,
          (1 + 5 * (rank() over (order by order_count) - 1) // count(*) over ())::int as frequency_score,
          (1 + 5 * (rank() over (order by spent_cents) - 1) // count(*) over ())::int as monetary_score
from ({BUYER_ACTIVITY})
"""

SELLER_SCORECARD = f"""
select *, rank() over (partition by seller_state order by item_revenue desc) as state_rank
from (select seller_id, seller_state, count(order_id) as item_count, count(distinct order_id) as order_count,
             count(distinct customer_unique_id) as buyer_count, {sum_money_sql("price")} as item_revenue,
             avg((order_delivered_carrier_date > shipping_limit_date)::int) as late_share
      from sellers left join (select * from {ITEMS} join {_DELIVERED} using (order_id)
                                left join {ACCOUNTS} using (customer_id)) using (seller_id)
      group by all)
"""
DELIVERY_BY_ROUTE = """
select seller_state, customer_state, count(*) as order_count, sum(seconds) / count(*) / 86400 as avg_days,
       list(seconds order by seconds)[(count(*) + 1) // 2] / 86400 as median_days,
       list(seconds order by seconds)[(9 * count(*) + 9) // 10] / 86400 as p90_days,
       count(*) filter (late) as late_count
from (select distinct order_id, seller_state, customer_state,
             (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 1e6 as seconds,
             order_delivered_customer_date::date > order_estimated_delivery_date::date as late
      from shop_orders join shop_customers using (customer_id) join order_items using (order_id)
        join sellers using (seller_id)
      where order_status = 'delivered' and seconds is not null)
group by 1, 2
"""
_WEEKDAY_COUNTS = ", ".join(
    f"count(*) filter (hour(bought) = n and strftime(bought, '%a') = '{day}') as {day.lower()}"
    for day in ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
)
ORDERS_BY_WEEKDAY_HOUR = f"""
select year(bought)::int as purchase_year, n::int as purchase_hour, {_WEEKDAY_COUNTS}
from (select order_purchase_timestamp as bought, unnest(range(24)) as n from {ORDERS})
where bought is not null group by 1, 2
"""
ORDER_BACKLOG_DAILY = f"""
with kept as (select order_purchase_timestamp::date as bought, order_delivered_customer_date::date as arrived,
                     order_estimated_delivery_date::date as due
              from {ORDERS}
              where bought is not null and order_status is distinct from 'canceled'
                and (order_status is distinct from 'delivered' or arrived is not null)),
days as (select unnest(generate_series(min(bought), max(bought), interval 1 day))::date as snapshot_date from kept)
select snapshot_date, count(*) filter (bought = snapshot_date) as new_orders,
       count(*) filter (arrived is null or arrived > snapshot_date) as open_orders,
       count(*) filter ((arrived is null or arrived > snapshot_date) and due < snapshot_date) as overdue_orders
from days join kept on bought <= snapshot_date group by 1
"""

LEAD_FUNNEL = f"""
select origin, date_trunc('month', first_contact_date)::date as contact_month, count(*) as lead_count,
       count(d.mql_id) as won_count,
       count(*) filter (seller_id in (select seller_id from order_items)) as selling_count,
       won_count / lead_count as win_rate, avg(won_date::date - first_contact_date::date) as avg_days_to_win
from marketing_leads l left join {DEALS} d on l.mql_id = d.mql_id group by 1, 2
"""
DEAL_TEAM_PERFORMANCE = f"""
with sales as (select seller_id, {sum_money_sql("price")} as sold from {ITEMS} join {_DELIVERED} using (order_id) group by 1),
deals as (select *, row_number() over (partition by sdr_id, sr_id, seller_id) = 1 as first_win from {DEALS})
select sdr_id, sr_id, count(*) as deal_count, {sum_money_sql("declared_monthly_revenue")} as declared_total,
       count(distinct seller_id) as seller_count, count(sold) filter (first_win) as selling_count,
       {sum_money_sql("if(first_win, sold, 0)")} as item_revenue
from deals left join sales using (seller_id) group by 1, 2
"""
LEAD_ORIGIN_REVENUE = f"""
with wins as (select seller_id, won_date, origin from {DEALS} join marketing_leads using (mql_id)
              where won_date is not null
              qualify row_number() over (partition by seller_id order by won_date, mql_id) = 1)
select origin, date_diff('month', won_date, bought)::int as months_since_win, count(distinct seller_id) as seller_count,
       count(distinct order_id) as order_count, {sum_money_sql("price")} as item_revenue
from wins join {ITEMS} using (seller_id) join {_DELIVERED} using (order_id) where bought >= won_date group by 1, 2
"""
