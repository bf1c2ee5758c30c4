"""Returned retail quantities settled against the purchases that they take back.

A return takes from the newest purchase first, so the open purchases of a
customer and product form a stack. Lines are added up per invoice, only products
that the customer returned are looked at, and each task walks through its
invoices in order of date. It holds the open purchases of one customer and
product at a time, never a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.timeparts import parse_utc
from stratum.operators.joins import semi_join
from stratum.plans import retail

PRODUCT = ["CustomerID", "StockCode"]
SETTLED = "CustomerID int, StockCode string, return_invoice string, purchase_invoice string, quantity bigint"


def returned_lines(raw: DataFrame) -> DataFrame:
    """Cancelled lines of known customers, with the units given back as a positive number."""
    given_back = F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull()
    return raw.where(given_back).withColumns({
        "Quantity": -F.col("Quantity").cast("long"),
        "InvoiceDate": parse_utc("InvoiceDate", retail.INVOICE_DATE_PATTERN)})


def per_invoice(lines: DataFrame, is_return: bool) -> DataFrame:
    return (lines.groupBy(*PRODUCT, "InvoiceNo")
            .agg(F.sum("Quantity").alias("units"), F.min("InvoiceDate").alias("day"))
            .withColumn("is_return", F.lit(is_return)))


def _take_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    product, bought = None, []
    for batch in batches:
        settled = []
        for customer, code, invoice, is_return, units in batch.itertuples(index=False, name=None):
            if (customer, code) != product:
                product, bought = (customer, code), []
            if not is_return:
                bought.append((invoice, units))
                continue
            while units and bought:
                purchase, left = bought.pop()
                taken = min(units, left)
                settled.append((customer, code, invoice, purchase, taken))
                units -= taken
                if left > taken:
                    bought.append((purchase, left - taken))
            if units:
                settled.append((customer, code, invoice, None, units))
        yield pd.DataFrame(settled, columns=["CustomerID", "StockCode", "return_invoice", "purchase_invoice", "quantity"])


def settle(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per return and purchase it takes from; units without a purchase have none.

    Among equal dates purchases come before returns, and the smaller invoice
    number is returned, and taken back, first. Lines without a date are oldest.
    """
    back = per_invoice(returns, True)
    events = per_invoice(semi_join(purchases, back.select(*PRODUCT).distinct(), PRODUCT), False).unionByName(back)
    # Purchases of one date are stacked from the largest number to the smallest, which is then on top.
    stacked = F.when(~F.col("is_return"), F.col("InvoiceNo")).desc()
    ordered = (events.repartition(*PRODUCT)
               .sortWithinPartitions(*PRODUCT, F.col("day").asc_nulls_first(), "is_return", stacked, "InvoiceNo"))
    return ordered.select(*PRODUCT, "InvoiceNo", "is_return", "units").mapInPandas(_take_back, SETTLED)


def returns_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned quantity with the purchase invoice that it takes back."""
    raw = retail.invoices(spark, data_dir)
    return settle(retail.clean_lines(raw), returned_lines(raw))
