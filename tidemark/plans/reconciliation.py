"""Whether an order's total agrees with its lines, payments and refunds. A gap points to lost or wrong messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.changes import clean_changes, data_int, data_money

PAID = "1602"


def order_reconciliation(raw: DataFrame) -> DataFrame:
    """One row for each order that any of its order, line, payment or refund rows names, as these rows are now.

    The latest change of a row counts, and a deleted row doesn't. ``lines_gap`` is what the total differs from the lines
    and the freight by; it is null where the order itself is missing, and such an order isn't balanced. Rows without
    an id or an order id are left out.
    """
    table, data = F.col("table_name"), F.col("data")
    amount = (F.when(table == "order_detail", data_money("split_total_amount"))
              .when(table == "order_refund_info", data_money("refund_amount")).otherwise(data_money("total_amount")))
    freight = F.coalesce(data_money("feight_fee"), F.lit(0)) - F.coalesce(data_money("feight_fee_reduce"), F.lit(0))
    status = F.when(table == "order_info", data["order_status"]).when(table == "payment_info", data["payment_status"])
    changes = (clean_changes(raw).where(table.isin("order_info", "order_detail", "payment_info", "order_refund_info"))
               .select("seq", "table_name", "change_type", data_int("id").alias("id"), status.alias("status"), amount.alias("amount"),
                       F.when(table == "order_info", data_int("id")).otherwise(data_int("order_id")).alias("order_id"), freight.alias("freight")))
    rows = (changes.where("id is not null").groupBy("table_name", "id")
            .agg(F.max_by(F.struct("change_type", "order_id", "status", "amount", "freight"), "seq").alias("last"))
            .select("table_name", "last.*").where("change_type <> 'delete' and order_id is not null"))

    def of(name: str, value: Column) -> Column:
        return F.when(table == name, value)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(18,2)")

    orders = rows.groupBy("order_id").agg(
        F.max(of("order_info", F.col("status"))).alias("order_status"),
        F.max(of("order_info", F.col("amount"))).cast("decimal(16,2)").alias("total_amount"),
        F.count_if(table == "order_detail").alias("line_count"),
        total(of("order_detail", F.col("amount"))).alias("lines_amount"),
        total(F.when((table == "payment_info") & (F.col("status") == PAID), F.col("amount"))).alias("paid_amount"),
        total(of("order_refund_info", F.col("amount"))).alias("refund_amount"),
        F.max(of("order_info", F.col("freight"))).alias("_freight"))
    gap = (F.col("total_amount") - F.col("lines_amount") - F.col("_freight")).cast("decimal(18,2)")
    settled = (F.col("paid_amount") == 0) | (F.col("paid_amount") == F.col("total_amount"))
    return (orders.withColumn("lines_gap", gap).withColumn("balanced", F.coalesce((F.col("lines_gap") == 0) & settled, F.lit(False)))
            .drop("_freight"))
