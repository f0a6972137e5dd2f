"""Revenue reports over the store tables and the fact table.

Two rounding rules exist side by side. Reports built straight from order lines
(total revenue, sales by store, best sellers) sum the exact line amounts and
round once; reports over the fact table sum the per-line rounded revenue.

Reports from order lines skip joins the answer does not need: lines are
pre-aggregated per order or per product before they meet a dimension, so the
aggregation shuffles partial sums rather than lines, and hot stores or
products are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import line_amount, money_sum, round_cents
from ..sources.tables import RetailTables, retail_tables
from .sales import SALES_SUMMARY_SQL, facts_of

FACTS_CTE = f"WITH f AS ({SALES_SUMMARY_SQL})"


# --- reports from order lines --------------------------------------------------

def total_revenue_of(tables: RetailTables) -> DataFrame:
    """Exact sum of all distinct order lines' amounts, rounded once."""
    return tables.table("order_items").agg(round_cents(F.sum(line_amount())).alias("total_revenue"))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_revenue_of(retail_tables(spark, data_dir))


TOTAL_REVENUE_SQL = """
SELECT CAST(round(sum(quantity * list_price * (1 - discount)), 2) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM order_items)
"""


def order_amounts(tables: RetailTables) -> DataFrame:
    """Exact amount per order with at least one line (lines clustered by order_id)."""
    return (tables.table("order_items")
            .groupBy("order_id")
            .agg(F.sum(line_amount()).alias("amount")))


def sales_by_store_of(tables: RetailTables) -> DataFrame:
    """Per store: orders with lines and their revenue, highest revenue first.

    Orders without a customer count. Lines are summed per order first; each
    order belongs to one store, so counting orders needs no distinct count.
    """
    orders = tables.table("store_orders").select("order_id", "store_id")
    stores = tables.dimension("stores", tables.table("stores").select("store_id", "store_name"))
    per_order = order_amounts(tables).join(orders, "order_id").join(stores, "store_id")
    return (per_order.groupBy("store_name")
            .agg(F.count(F.lit(1)).alias("total_orders"), round_cents(F.sum("amount")).alias("revenue"))
            .orderBy(F.desc("revenue"), "store_name"))


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_store_of(retail_tables(spark, data_dir))


SALES_BY_STORE_SQL = """
SELECT s.store_name, count(DISTINCT o.order_id) AS total_orders,
       CAST(round(sum(i.quantity * i.list_price * (1 - i.discount)), 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM store_orders) o
JOIN (SELECT DISTINCT * FROM stores) s ON o.store_id = s.store_id
JOIN (SELECT DISTINCT * FROM order_items) i ON o.order_id = i.order_id
GROUP BY s.store_name
ORDER BY revenue DESC, store_name
"""


def approx_orders_by_store(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sales by store with a HyperLogLog++ count of distinct orders.

    Revenue stays exact; ``rsd`` is the relative standard deviation of the
    order count (1% keeps a 5% bound at five standard deviations).
    """
    tables = retail_tables(spark, data_dir)
    orders = tables.table("store_orders").select("order_id", "store_id")
    stores = tables.dimension("stores", tables.table("stores").select("store_id", "store_name"))
    lines = tables.table("order_items").join(orders, "order_id").join(stores, "store_id")
    return (lines.groupBy("store_name")
            .agg(F.approx_count_distinct("order_id", rsd).alias("total_orders"),
                 round_cents(F.sum(line_amount())).alias("revenue"))
            .orderBy(F.desc("revenue"), "store_name"))


def best_sellers_of(tables: RetailTables, k: int = 10) -> DataFrame:
    """Top-k product and brand names by units sold, with exact revenue.

    Every distinct line counts (no order join). Lines are summed per product
    first, so the shuffle carries one partial row per product and partition.
    """
    per_product = (tables.table("order_items").groupBy("product_id")
                   .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount")))
    brands = tables.dimension("brands", tables.table("brands").select("brand_id", "brand_name"))
    prods = tables.small("products", tables.table("products")
                         .select("product_id", "product_name", "brand_id").join(brands, "brand_id"))
    return (per_product.join(prods, "product_id")
            .groupBy("product_name", "brand_name")
            .agg(F.sum("units").cast("bigint").alias("units_sold"),
                 round_cents(F.sum("amount")).alias("revenue"))
            .orderBy(F.desc("units_sold"), "product_name", "brand_name")
            .limit(k))


def best_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return best_sellers_of(retail_tables(spark, data_dir), k)


BEST_SELLERS_SQL = """
SELECT p.product_name, b.brand_name, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(i.quantity * i.list_price * (1 - i.discount)), 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM products) p ON i.product_id = p.product_id
JOIN (SELECT DISTINCT * FROM brands) b ON p.brand_id = b.brand_id
GROUP BY p.product_name, b.brand_name
ORDER BY units_sold DESC, product_name, brand_name
LIMIT 10
"""


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct orders with no shipped_date, any status or customer."""
    orders = retail_tables(spark, data_dir).table("store_orders")
    return orders.agg(F.count_if(F.col("shipped_date").isNull()).alias("unshipped_orders"))


UNSHIPPED_ORDERS_SQL = """
SELECT count(DISTINCT order_id) AS unshipped_orders FROM store_orders WHERE shipped_date IS NULL
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row count of each of the nine tables, under display names."""
    tables = retail_tables(spark, data_dir)
    parts = [tables.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(schemas.DISPLAY_NAMES[t]).alias("table_name"), "row_count")
             for t in schemas.TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{schemas.DISPLAY_NAMES[t]}' AS table_name, count(*) AS row_count "
    f"FROM (SELECT DISTINCT * FROM {t})" for t in schemas.TABLE_NAMES)


# --- reports over the fact table ----------------------------------------------

def revenue_by(sales: DataFrame, key: str, ascending: bool = True, drop_null: bool = False) -> DataFrame:
    """Sum of fact revenue per value of ``key``; ties ordered by the key."""
    if drop_null:
        sales = sales.filter(F.col(key).isNotNull())
    out = sales.groupBy(key).agg(money_sum("revenue").alias("revenue"))
    order = F.col("revenue").asc() if ascending else F.col("revenue").desc()
    return out.orderBy(order, F.col(key).asc())


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by(facts_of(spark, data_dir), "store_name")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by(facts_of(spark, data_dir), "category_name")


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by(facts_of(spark, data_dir), "brand_name")


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by(facts_of(spark, data_dir), "state", ascending=False, drop_null=True)


def _revenue_by_sql(key: str, desc: bool = False, drop_null: bool = False) -> str:
    where = f"WHERE {key} IS NOT NULL" if drop_null else ""
    return (f"{FACTS_CTE}\nSELECT {key}, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM f {where} "
            f"GROUP BY {key} ORDER BY revenue {'DESC' if desc else 'ASC'}, {key}")


REVENUE_BY_STORE_SQL = _revenue_by_sql("store_name")
REVENUE_BY_CATEGORY_SQL = _revenue_by_sql("category_name")
REVENUE_BY_BRAND_SQL = _revenue_by_sql("brand_name")
REVENUE_BY_STATE_SQL = _revenue_by_sql("state", desc=True, drop_null=True)


def revenue_by_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and lines per staff name (namesakes merge)."""
    sales = facts_of(spark, data_dir)
    return (sales.groupBy("staff_name")
            .agg(money_sum("revenue").alias("revenue"),
                 F.count_distinct("order_id").alias("total_orders"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("revenue"), "staff_name"))


REVENUE_BY_STAFF_SQL = f"""{FACTS_CTE}
SELECT staff_name, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS total_orders, count(*) AS lines
FROM f GROUP BY staff_name ORDER BY revenue DESC, staff_name
"""


def monthly_revenue_of(sales: DataFrame) -> DataFrame:
    """Revenue per yyyy-MM month of order date; months without sales absent."""
    return (sales.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(money_sum("revenue").alias("revenue"))
            .orderBy("month"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_of(facts_of(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""{FACTS_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM f GROUP BY 1 ORDER BY 1
"""


def store_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per store, category and month."""
    sales = facts_of(spark, data_dir)
    return (sales.groupBy("store_name", "category_name",
                          F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(money_sum("revenue").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.count_distinct("order_id").alias("total_orders")))


STORE_CATEGORY_MONTHLY_REVENUE_SQL = f"""{FACTS_CTE}
SELECT store_name, category_name, strftime(order_date, '%Y-%m') AS month,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT order_id) AS total_orders
FROM f GROUP BY 1, 2, 3
"""


def top_by_revenue(sales: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k values of ``key`` with the highest revenue, listed smallest first."""
    top = (sales.filter(F.col(key).isNotNull())
           .groupBy(key).agg(money_sum("revenue").alias("revenue"))
           .orderBy(F.desc("revenue"), F.asc(key)).limit(k))
    return top.orderBy(F.asc("revenue"), F.asc(key))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_by_revenue(facts_of(spark, data_dir), "product_name", k)


def top_cities_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_by_revenue(facts_of(spark, data_dir), "city", k)


def _top_sql(key: str) -> str:
    return f"""{FACTS_CTE}
SELECT * FROM (SELECT {key}, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM f
               WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY revenue DESC, {key} LIMIT 10)
ORDER BY revenue, {key}
"""


TOP_PRODUCTS_BY_REVENUE_SQL = _top_sql("product_name")
TOP_CITIES_BY_REVENUE_SQL = _top_sql("city")


def latest_sales(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most recent fact rows; ties by order_id, then item_id."""
    return facts_of(spark, data_dir).orderBy(F.desc("order_date"), "order_id", "item_id").limit(k)


LATEST_SALES_SQL = f"{FACTS_CTE}\nSELECT * FROM f ORDER BY order_date DESC, order_id, item_id LIMIT 20"


def snapshot_date_of(sales: DataFrame) -> DataFrame:
    return sales.agg(F.max("order_date").alias("snapshot_date"))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest order date among the fact rows: the reference date for recency."""
    return snapshot_date_of(facts_of(spark, data_dir))


SNAPSHOT_DATE_SQL = f"{FACTS_CTE}\nSELECT max(order_date) AS snapshot_date FROM f"

CORRELATION_COLUMNS = ("quantity", "list_price", "discount", "revenue")


def correlation_matrix(sales: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, in one pass.

    covar_pop / (stddev_pop * stddev_pop) over rows where both values are
    present; NULL when a deviation is 0 or no row qualifies.
    """
    aggs = []
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [F.covar_pop(xv, yv).alias(f"c_{x}_{y}"),
                 F.stddev_pop(xv).alias(f"sx_{x}_{y}"),
                 F.stddev_pop(yv).alias(f"sy_{x}_{y}")]
    wide = sales.agg(*aggs)
    entries = []
    for x in cols:
        for y in cols:
            a, b = (x, y) if cols.index(x) <= cols.index(y) else (y, x)
            denom = F.col(f"sx_{a}_{b}") * F.col(f"sy_{a}_{b}")
            r = F.when(denom > 0, F.col(f"c_{a}_{b}") / denom)
            r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
            entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("correlation")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def sales_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(facts_of(spark, data_dir))


SALES_CORRELATION_MATRIX_SQL = f"""{FACTS_CTE},
v AS (SELECT CAST(quantity AS DOUBLE) AS quantity, CAST(list_price AS DOUBLE) AS list_price,
             CAST(discount AS DOUBLE) AS discount, CAST(revenue AS DOUBLE) AS revenue FROM f),
l AS (SELECT 'quantity' AS name UNION ALL SELECT 'list_price' UNION ALL SELECT 'discount' UNION ALL SELECT 'revenue'),
p AS (SELECT a.name AS x, b.name AS y FROM l a, l b),
pts AS (SELECT p.x, p.y,
          CASE p.x WHEN 'quantity' THEN v.quantity WHEN 'list_price' THEN v.list_price
                   WHEN 'discount' THEN v.discount ELSE v.revenue END AS xv,
          CASE p.y WHEN 'quantity' THEN v.quantity WHEN 'list_price' THEN v.list_price
                   WHEN 'discount' THEN v.discount ELSE v.revenue END AS yv
        FROM p, v)
SELECT x, y, CASE WHEN stddev_pop(xv) * stddev_pop(yv) > 0
                  THEN greatest(-1.0, least(1.0, covar_pop(xv, yv) / (stddev_pop(xv) * stddev_pop(yv)))) END
             AS correlation
FROM pts WHERE xv IS NOT NULL AND yv IS NOT NULL GROUP BY x, y
"""


def daily_revenue_of(sales: DataFrame, keys=()) -> DataFrame:
    """Sum of fact revenue per order date (and ``keys``); days without sales absent."""
    return sales.groupBy(*keys, "order_date").agg(money_sum("revenue").alias("revenue"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_of(facts_of(spark, data_dir))


DAILY_REVENUE_SQL = f"""{FACTS_CTE}
SELECT order_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM f GROUP BY order_date
"""


def store_monthly_growth_of(sales: DataFrame) -> DataFrame:
    """Revenue per store and calendar month with the same store's revenue in
    the calendar month before (NULL when it had no sales) and the relative
    change (NULL when the month before had no or zero revenue)."""
    monthly = (sales.groupBy("store_name", F.trunc("order_date", "month").alias("_m"))
               .agg(money_sum("revenue").alias("revenue")))
    before = monthly.select("store_name", F.add_months("_m", 1).alias("_m"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return (monthly.join(before, ["store_name", "_m"], "left")
            .select("store_name", F.date_format("_m", "yyyy-MM").alias("month"), "revenue", "prev_revenue",
                    growth.alias("growth")))


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_monthly_growth_of(facts_of(spark, data_dir))


STORE_MONTHLY_GROWTH_SQL = f"""{FACTS_CTE},
m AS (SELECT store_name, date_trunc('month', order_date) AS m, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
      FROM f GROUP BY ALL)
SELECT a.store_name, strftime(a.m, '%Y-%m') AS month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.store_name = b.store_name AND b.m = a.m - INTERVAL 1 MONTH
"""
