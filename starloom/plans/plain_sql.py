"""Reference DuckDB SQL over the source extracts, used by the tests to verify the output of each load.

Surrogate keys with arbitrary values are omitted.
"""

from starloom.sources.schemas import (
    DOUBLE,
    INT,
    ORDER_STAGING_SCHEMA,
    TEXT,
    TIME,
    TRANSLATED_PRODUCT_FIELDS,
    max_length,
)

ORDER_STAGING_ROWS = """
select * from shop_orders
  join order_items using (order_id) join shop_customers using (customer_id)
  join sellers using (seller_id) join order_payments using (order_id)
"""
PRODUCT_STAGING_ROWS = (
    "select * from products join category_translation using (product_category_name)"
)
LEAD_STAGING_ROWS = """
select * exclude (has_company, has_gtin, average_stock, declared_product_catalog_size)
from marketing_leads left join closed_deals using (mql_id)
"""
ORDERS_WITH_PRODUCTS = f"select * from ({ORDER_STAGING_ROWS}) join ({PRODUCT_STAGING_ROWS}) using (product_id)"
SELLING_LEADS = f"""
select distinct mql_id, seller_id, first_contact_date, origin, sdr_id, sr_id, won_date, business_segment, lead_type,
       lead_behaviour_profile, business_type, declared_monthly_revenue, sellers.* exclude (seller_id)
from ({LEAD_STAGING_ROWS}) join sellers using (seller_id)
where seller_id in (select seller_id from ({ORDER_STAGING_ROWS}))
"""

ORDER_MEMBERS = f"select distinct order_id, null::int as order_item_id, order_status from ({ORDER_STAGING_ROWS})"
TIME_MEMBERS = f"""
select distinct order_purchase_timestamp,
       year(order_purchase_timestamp)::int as order_purchase_year,
       quarter(order_purchase_timestamp)::int as order_purchase_quarter,
       month(order_purchase_timestamp)::int as order_purchase_month,
       strftime(order_purchase_timestamp, '%b') as order_purchase_month_name,
       day(order_purchase_timestamp)::int as order_purchase_day,
       dayofweek(order_purchase_timestamp)::int as order_purchase_dow,
       strftime(order_purchase_timestamp, '%a') as order_purchase_day_name,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
from ({ORDER_STAGING_ROWS})
"""
PAYMENT_MEMBERS = f"select distinct columns('^payment_') from ({ORDER_STAGING_ROWS})"
CUSTOMER_MEMBERS = f"""
select distinct columns('^customer_'), 'Unknown' as previous_city, 'Unknown' as present_city from ({ORDER_STAGING_ROWS})
"""
CUSTOMER_LOCATION_MEMBERS = (
    f"select distinct columns('^customer_(zip|city|state)') from ({ORDER_STAGING_ROWS})"
)
SELLER_MEMBERS = f"select distinct columns('^seller_') from ({ORDER_STAGING_ROWS})"
SELLER_LOCATION_MEMBERS = (
    f"select distinct columns('^seller_(zip|city|state)') from ({ORDER_STAGING_ROWS})"
)
PRODUCT_MEMBERS = f"""
select *, 'Y' as current_flag, '2016-01-01' as rowstartdate, '9999-12-31' as rowenddate from ({PRODUCT_STAGING_ROWS})
"""
CATEGORY_MEMBERS = (
    f"select distinct columns('^product_category_') from ({PRODUCT_STAGING_ROWS})"
)
DEAL_MEMBERS = f"select distinct sdr_id, sr_id from ({LEAD_STAGING_ROWS})"
LEAD_MEMBERS = "select * from marketing_leads"

DIMENSION_ROW_COUNT_CHECKS = f"""
with staged as ({ORDER_STAGING_ROWS})
select *, expected = actual as ok from (values
  ('dim_order', (select count(distinct order_id) from staged), (select count(*) from ({ORDER_MEMBERS}))),
  ('dim_customer', (select count(distinct customer_id) from staged), (select count(*) from ({CUSTOMER_MEMBERS}))),
  ('dim_seller', (select count(distinct seller_id) from staged), (select count(*) from ({SELLER_MEMBERS}))),
  ('dim_cate_translation', (select count(distinct product_category_name) from ({PRODUCT_STAGING_ROWS})),
     (select count(*) from ({CATEGORY_MEMBERS}))),
  ('dim_marketing_qualified_leads', (select count(distinct mql_id) from ({LEAD_STAGING_ROWS})),
     (select count(*) from ({LEAD_MEMBERS}))),
  ('dim_time', (select count(*) from ({ORDER_MEMBERS})), (select count(*) from ({TIME_MEMBERS})))
) sizes(table_name, expected, actual)
"""

_PAYMENT_NOT_NULL = "columns('^payment_') is not null"
SOLD_ROWS = f"""
select * from (select * from ({ORDERS_WITH_PRODUCTS}) where {_PAYMENT_NOT_NULL})
where columns('^(customer|seller)_(zip|city|state)') is not null
"""
_SOLD_AND_UNSOLD = f"""
with sold as ({SOLD_ROWS})
select * from sold union all by name select * from ({PRODUCT_STAGING_ROWS}) anti join sold using (product_id)
"""
ORDER_FACT = f"""
select order_id, customer_id, seller_id, order_item_id, shipping_limit_date, order_status, columns('^payment_'),
       price, freight_value, columns('^product_.*_(qty|g|cm)$'), product_id, order_purchase_timestamp,
       order_delivered_customer_date, customer_zip_code_prefix, seller_zip_code_prefix
from ({_SOLD_AND_UNSOLD})
"""
SUMMARY_FACT = f"""
select order_id, avg(freight_value) as avg_freight_value, avg(payment_value) as avg_payment_value,
       avg(price) as avg_price, payment_sequential, order_purchase_timestamp
from ({ORDERS_WITH_PRODUCTS}) where {_PAYMENT_NOT_NULL} group by all
"""
MARKETING_FACT = f"""
select mql_id, seller_id, business_segment, lead_type, first_contact_date, won_date, lead_behaviour_profile,
       business_type, declared_monthly_revenue, sdr_id, sr_id
from ({SELLING_LEADS}) where sdr_id is not null and sr_id is not null
"""
ORDER_LINES_AFTER_TWO_DELIVERIES = f"""
select order_id, order_item_id, payment_sequential, customer_id, seller_id, price,
       case when order_id is null then null when order_purchase_timestamp < '2017-12-01' then 1 else 2 end
         as last_delivery,
       order_purchase_timestamp, payment_value, product_id
from ({_SOLD_AND_UNSOLD})
"""
PAYMENT_KEYS_AFTER_TWO_LOADS = """
select row_number() over (order by load_no, payment_sequential nulls last, payment_type nulls last,
                          payment_installments nulls last, payment_value nulls last) as payment_id, *
from (select columns('^payment_'), min(if(order_purchase_timestamp < '2018-01-01', 1, 2)) as load_no
      from order_payments left join shop_orders using (order_id) group by all)
"""

_STAR_SCHEMA = {
    "order_staging": ORDER_STAGING_ROWS,
    "product_staging": PRODUCT_STAGING_ROWS,
    "mql_staging": LEAD_STAGING_ROWS,
    "temp_order": ORDERS_WITH_PRODUCTS,
    "temp_mql": SELLING_LEADS,
    "dim_order": ORDER_MEMBERS,
    "dim_time": TIME_MEMBERS,
    "dim_payments": PAYMENT_MEMBERS,
    "dim_customer": CUSTOMER_MEMBERS,
    "dim_customer_location": CUSTOMER_LOCATION_MEMBERS,
    "dim_seller": SELLER_MEMBERS,
    "dim_seller_location": SELLER_LOCATION_MEMBERS,
    "dim_products": PRODUCT_MEMBERS,
    "dim_cate_translation": CATEGORY_MEMBERS,
    "dim_deals": DEAL_MEMBERS,
    "dim_marketing_qualified_leads": LEAD_MEMBERS,
    "fact_order": ORDER_FACT,
    "fact_marketing": MARKETING_FACT,
    "fact_cum_order": SUMMARY_FACT,
}
WAREHOUSE_SUMMARY = " union all ".join(
    f"""select '{table}' as table_name, count(*) as row_count,
               if('{table}' like 'dim%', 0, null)::bigint as bad_keys,
               if('{table}' like 'fact%', 0, null)::bigint as orphan_rows
        from ({query})""" for table, query in _STAR_SCHEMA.items()
)

_EFFECTIVE_CHANGES = """
select distinct * from product_changes where product_id is not null and change_date != date '9999-12-31'
"""
PRODUCT_VERSIONS = f"""
select *, -1::bigint as change_seq, date '2016-01-01' as change_date from ({PRODUCT_STAGING_ROWS})
union all by name {_EFFECTIVE_CHANGES}
"""
PRODUCT_HISTORY = f"""
select columns('^product_'), if(lead(change_date) over later is null, 'Y', 'N') as current_flag,
       change_date::varchar as rowstartdate,
       coalesce((lead(change_date) over later)::varchar, '9999-12-31') as rowenddate, change_seq
from ({PRODUCT_VERSIONS}) window later as (partition by product_id order by change_date, change_seq)
"""
PRODUCT_STAGING_WITH_CHANGES = f"""
select *, '9999-12-31' as change_date from ({PRODUCT_STAGING_ROWS})
union all select columns('^product_'), change_date::varchar from product_changes
"""
CURRENT_CATALOG = f"""
select * exclude (change_date, change_seq, product_category_name_english),
       case when change_seq is null then 'kept'
            when product_id in (select product_id from products) then 'updated' else 'inserted' end as outcome,
       change_date, change_seq
from (select * from products union all by name {_EFFECTIVE_CHANGES})
qualify row_number() over (partition by product_id order by change_date desc nulls last, change_seq desc) = 1
"""

LATEST_CUSTOMER_MOVES = """
select customer_id, customer_city as new_city, change_date as moved_on,
       lead(customer_city) over newest_first as city_before, count(*) over (partition by customer_id) as move_count
from (select distinct * from customer_moves where change_date != date '9999-12-31')
window newest_first as (partition by customer_id order by change_date desc, change_seq desc)
qualify row_number() over newest_first = 1
"""
CUSTOMERS_AFTER_MOVES = f"""
select c.* replace (if(moved_on is null, previous_city, customer_city) as previous_city,
                    if(moved_on is null, present_city, new_city) as present_city)
from ({CUSTOMER_MEMBERS}) c left join ({LATEST_CUSTOMER_MOVES}) using (customer_id)
"""
ORDER_STAGING_AFTER_MOVES = f"""
select s.* replace (if(moved_on is null, customer_city, new_city) as customer_city),
       coalesce(moved_on::varchar, '9999-12-31') as change_date
from ({ORDER_STAGING_ROWS}) s left join ({LATEST_CUSTOMER_MOVES}) using (customer_id)
"""
PRIOR_CITIES = f"""
select distinct customer_id, if(move_count = 1, customer_city, city_before) as previous_city, new_city as present_city,
       moved_on, move_count
from shop_customers join ({LATEST_CUSTOMER_MOVES}) using (customer_id)
"""

SORTED_ITEMS = """
select row_number() over (order by seller_id nulls last, price desc nulls first, order_id, order_item_id)
         as sort_position, *
from order_items
"""

# A line's quoting is valid if concatenating its comma-terminated fields reproduces the whole line.
_SPLIT_LINES = """
select file_name, line_no, line_text,
       if(array_to_string(pieces, '') = line_text || ',',
          [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), nullif(piece[:-2], '')) for piece in pieces],
          null) as fields
from (select *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') as pieces from order_csv_lines)
"""
_TYPE_CHECKS = {
    TEXT: "length({field}) <= {limit}",
    DOUBLE: r"regexp_full_match({field}, '-?\d+(\.\d+)?')",
    INT: r"regexp_full_match({field}, '-?\d+(\.0+)?') and try_cast({field} as int) is not null",
    TIME: r"""regexp_full_match({field}, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction})?')
              and {field} >= '0001' and try_cast({field} as timestamp) is not null""",
}
_ERROR_REASONS = {TEXT: "length", DOUBLE: "number", INT: "number", TIME: "timestamp"}


def _build_line_validation_sql(fraction_pattern: str) -> str:
    """Build SQL that returns each line with its first validation error, given the regex for fractional seconds."""
    field_error_cases = " ".join(
        f"""when fields[{n}] is not null and not
              ({_TYPE_CHECKS[column.dataType].format(field=f"fields[{n}]", limit=max_length(column.name), fraction=fraction_pattern)})
            then ['{_ERROR_REASONS[column.dataType]}', '{column.name}']"""
        for n, column in enumerate(ORDER_STAGING_SCHEMA, 1)
    )
    return f"""
    select *, case when line_no = 1 then null when fields is null then ['quoting']
                   when len(fields) != 25 then ['field_count'] {field_error_cases} end as fault
    from ({_SPLIT_LINES})
    """


VALIDATED_LINES = _build_line_validation_sql(r"(\.\d{1,6})?")
_VALIDATED_LINES_WHOLE_SECONDS = _build_line_validation_sql("")
_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{n}] as {column.dataType.simpleString().removesuffix('_ntz')}) as {column.name}"
    for n, column in enumerate(ORDER_STAGING_SCHEMA, 1)
)
ACCEPTED_RECORDS = f"""
select file_name, line_no, {_TYPED_FIELDS} from ({VALIDATED_LINES})
where line_no != 1 qualify count(fault) over (partition by file_name) = 0
"""
QUARANTINED_RECORDS = f"""
select file_name, line_no, fault[1] as reason, fault[2] as column_name, line_text
from ({_VALIDATED_LINES_WHOLE_SECONDS}) where fault is not null
"""
FILE_LEDGER = f"""
select file_name, count(*) filter (line_no != 1) as record_count, count(fault) as bad_count,
       min(line_no) filter (fault is not null) as first_bad_line, if(bad_count = 0, record_count, 0) as loaded_count
from ({_VALIDATED_LINES_WHOLE_SECONDS}) group by 1
"""
INFERRED_COLUMNS = rf"""
with lines as ({_SPLIT_LINES}),
headers as (select file_name, len(fields) as width, unnest(fields) as name, generate_subscripts(fields, 1) as n
            from lines where line_no = 1),
cells as (select h.file_name, n, name, line_no, nullif(fields[n], '') as cell
          from headers h left join lines r on h.file_name = r.file_name and line_no != 1 and len(fields) = width)
select file_name, n::int as column_position, nullif(name, '') as column_name, count(line_no) as row_count,
       row_count - count(cell) as missing_count,
       case when row_count > 0 and count(*) filter (regexp_full_match(cell, '-?\d+')) = row_count then 'integer'
            when count(*) filter (regexp_full_match(cell, '-?\d+(\.\d+)?')) = count(cell) then 'float'
            else 'text' end as inferred_type
from cells group by file_name, n, name
"""
INFERRED_CELLS = f"""
with columns as (select *, count(*) over (partition by file_name) as width from ({INFERRED_COLUMNS})),
cells as (select file_name, line_no, column_position, column_name, nullif(fields[column_position], '') as cell,
                 if(inferred_type = 'integer' and bool_or(try_cast(cell as bigint) is null)
                    over (partition by file_name, column_position), 'text', inferred_type) as kind
          from columns join ({_SPLIT_LINES}) using (file_name) where line_no != 1 and len(fields) = width)
select * exclude (cell, kind), if(kind = 'integer', try_cast(cell as bigint), null) as integer_value,
       if(kind = 'float', try_cast(cell as double), null) as float_value, if(kind = 'text', cell, null) as text_value
from cells
"""

# The sequence number column and compared columns for each order part. The slices follow order staging's column order.
_ORDER_PARTS = {
    "order": (
        "null",
        ORDER_STAGING_SCHEMA.names[1:8] + ORDER_STAGING_SCHEMA.names[14:18],
    ),
    "item": (
        "order_item_id",
        ORDER_STAGING_SCHEMA.names[9:14] + ORDER_STAGING_SCHEMA.names[18:21],
    ),
    "payment": ("payment_sequential", ORDER_STAGING_SCHEMA.names[22:]),
}
_PART_CHANGES = " union all ".join(
    f"""select coalesce(old.order_id, new.order_id) as order_id, '{part}' as part,
               coalesce(old.part_no, new.part_no) as part_no,
               case when old.order_id is null then 'added' when new.order_id is null then 'removed'
                    else 'changed' end as change,
               concat_ws(',', {", ".join(f"if(old.{c} is distinct from new.{c}, '{c}', null)" for c in columns)})
                   as names
        from (select distinct order_id, {part_no_expr}::int as part_no, {", ".join(columns)} from stored) old
        full join (select *, {part_no_expr}::int as part_no from delivered
                   qualify line_no = max(line_no) over (partition by order_id, {part_no_expr}::int)) new
          on old.order_id = new.order_id and old.part_no is not distinct from new.part_no"""
    for part, (part_no_expr, columns) in _ORDER_PARTS.items()
)
DELIVERY_CHANGES = f"""
with accepted as (with order_csv_lines as (from order_update_lines) {ACCEPTED_RECORDS}),
delivered as materialized (from accepted where order_id is not null
                           qualify file_name = max(file_name) over (partition by order_id)),
stored as materialized (from ({ORDER_STAGING_ROWS}) semi join delivered using (order_id))
select * exclude (names), if(change = 'changed', names, null) as changed_columns
from ({_PART_CHANGES}) where change != 'changed' or names != ''
"""

VERSION_FINDINGS = """
with versions as (select *, count(*) filter (current_flag = 'Y') over (partition by product_id) as currents,
                         max(product_unique_id) over (partition by product_id) as newest
                  from product_versions),
undated as (select product_unique_id, product_id, unnest([
                if(product_id is null or current_flag is null or current_flag not in ('Y', 'N')
                   or rowstartdate is null or rowenddate is null, 'incomplete', null),
                if(rowenddate < rowstartdate, 'reversed', null),
                if(current_flag = 'Y' and rowenddate != '9999-12-31'
                   or current_flag = 'N' and rowenddate = '9999-12-31', 'flag_mismatch', null),
                if(product_id is not null and current_flag = 'Y' and currents > 1, 'several_current', null),
                if(product_id is not null and currents = 0 and product_unique_id = newest, 'no_current', null)
            ]) as finding from versions),
periods as (select *, max(rowenddate) over (partition by product_id order by rowstartdate, product_unique_id
                                            rows between unbounded preceding and 1 preceding) as covered
            from product_versions where product_id is not null and rowstartdate < rowenddate)
select *, null::text as from_date, null::text as to_date from undated where finding is not null
union all select product_unique_id, product_id, 'gap', covered::text, rowstartdate::text
          from periods where rowstartdate > covered
union all select product_unique_id, product_id, 'overlap', rowstartdate::text, least(rowenddate, covered)::text
          from periods where rowstartdate < covered
"""
_SAME_AS_PREVIOUS_VERSION = " and ".join(
    f"{c} is not distinct from lag({c}) over history"
    for c in ["since", *TRANSLATED_PRODUCT_FIELDS]
)
REPAIRED_VERSIONS = f"""
with started as (select *, coalesce(nullif(rowstartdate, '9999-12-31'), '2016-01-01') as since
                 from product_versions where product_id is not null),
marked as (select *, {_SAME_AS_PREVIOUS_VERSION} as merged from started
           window history as (partition by product_id order by since, product_unique_id)),
survivors as (select *, lead(since, 1, '9999-12-31') over history as until, if(until = '9999-12-31', 'Y', 'N') as flag
              from marked where not merged
              window history as (partition by product_id order by since, product_unique_id))
select product_unique_id, product_id,
       if(flag = current_flag and since = rowstartdate and until = rowenddate, 'kept', 'corrected') as action,
       product_unique_id as surviving_id, flag as current_flag, since::text as rowstartdate, until::text as rowenddate
from survivors
union all select m.product_unique_id, product_id, 'merged', max(s.product_unique_id), null, null, null
          from marked m join survivors s using (product_id, since)
          where m.merged and s.product_unique_id < m.product_unique_id group by all
union all select product_unique_id, product_id, 'quarantined', null, null, null, null
          from product_versions where product_id is null
"""
