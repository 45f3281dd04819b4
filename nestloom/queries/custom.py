"""Example of custom collections outside the film catalogue: customers with their orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampNTZType

from nestloom.model import Collection, LinkTable, SyncModel, Source, TrackedTable
from nestloom.operators.nesting import join_lists
from nestloom.operators.selection import only_ids, filter_links_by_ids
from nestloom.plans.rebuild import build_collection
from nestloom.schema import DOUBLE, LONG, STRING, nested, number, build_schema, text
from nestloom.sinks.store import TableStore
from nestloom.sources.tables import FileSource
from nestloom.workspace import new_shared_path

SALES_SCHEMAS = {
    "customer": build_schema(c_custkey=LONG, c_name=STRING, c_acctbal=DOUBLE),
    "orders": build_schema(
        o_orderkey=LONG,
        o_custkey=LONG,
        o_orderstatus=STRING,
        o_totalprice=DOUBLE,
        o_orderdate=TimestampNTZType(),
    ),
}


def build_customers(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Build one document per customer, with its orders nested and sorted by order id."""
    customers_df = (
        source["customer"]
        .select("c_custkey", "c_name", "c_acctbal")
        .toDF("id", "name", "balance")
    )
    order_struct = F.struct(
        F.col("o_orderkey").alias("id"),
        F.col("o_orderstatus").alias("status"),
        F.col("o_totalprice").alias("total"),
    )
    orders_by_customer = filter_links_by_ids(
        source["orders"], "o_custkey", ids
    ).groupBy(F.col("o_custkey").alias("id"))
    return join_lists(
        only_ids(customers_df, "id", ids),
        orders_by_customer.agg(
            F.sort_array(F.collect_list(order_struct)).alias("orders")
        ),
    )


def build_order_ids(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Build one document per customer, with a sorted array of its order ids."""
    customers_df = (
        source["customer"].select("c_custkey", "c_name").toDF("id", "name").fillna("")
    )
    orders_by_customer = filter_links_by_ids(
        source["orders"], "o_custkey", ids
    ).groupBy(F.col("o_custkey").alias("id"))
    order_ids = F.sort_array(F.collect_list("o_orderkey")).alias("order_ids")
    return join_lists(
        only_ids(customers_df, "id", ids), orders_by_customer.agg(order_ids)
    )


CUSTOMERS = Collection(
    "customers",
    build_schema(
        number("id", LONG),
        text("name"),
        number("balance", DOUBLE, default=0),
        nested("orders", number("id", LONG), text("status"), number("total", DOUBLE)),
    ),
    build_customers,
    root="customer",
    root_key="c_custkey",
)

# A child table with a foreign key to its parent serves as its own link table.
ORDER_LISTS = Collection(
    "order_lists",
    build_schema(number("id", LONG), text("name"), order_ids=ArrayType(LONG)),
    build_order_ids,
    root="customer",
    root_key="c_custkey",
    links={
        "orders": LinkTable("orders", document_key="o_custkey", entity_key="o_orderkey")
    },
)
SALES = SyncModel(
    (ORDER_LISTS,), (TrackedTable("orders", key="o_orderkey", time="o_orderdate"),)
)


def custom_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write customers with nested orders, using the same job that writes movies."""
    source = FileSource(spark, data_dir, SALES_SCHEMAS)
    target = TableStore(spark, new_shared_path(spark, "run"))
    return build_collection(source, target, CUSTOMERS).documents
