"""Expanding shipment-level rows to the transactions of the shipment.

A session or schedule names either a transaction or a shipment.  Shipment-level
rows are repeated once per link row of the shipment (repeated links give
repeated rows); a shipment without links keeps one row with a NULL transaction.

Only the shipment-level rows take part in the join: rows that already name a
transaction, or name no shipment, pass straight through without a shuffle.
This keeps the NULL join keys of the bulk of the rows out of one hash
partition, and lets Spark's adaptive execution broadcast the link table when it
is small at run time while falling back to a sort-merge join when it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_SHIPMENT = "shipment_id"
LINK_TRANSACTION = "containertransaction_id"


def link_pairs(links: DataFrame) -> DataFrame:
    """The (shipment, transaction) pairs of the link table, one per link row."""
    return links.select(
        F.col(LINK_SHIPMENT).alias("_link_shipment"),
        F.col(LINK_TRANSACTION).alias("_link_transaction"),
    )


def expand_sessions(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Give each session row one row per covered transaction.

    Adds ``derived_from_shipment``: NULL for rows that named a transaction,
    else the session's shipment id.  ``transaction_id`` becomes the covered
    transaction (NULL when the shipment has no link or is not named).  All
    other session columns pass through unchanged.
    """
    tx, ship = F.col("transaction_id"), F.col("shipment_id")
    ship_type = sessions.schema["shipment_id"].dataType
    tx_type = sessions.schema["transaction_id"].dataType

    direct = sessions.where(tx.isNotNull() | ship.isNull()).withColumn(
        "derived_from_shipment", F.lit(None).cast(ship_type)
    )
    shipment_level = (
        sessions.where(tx.isNull() & ship.isNotNull())
        .join(link_pairs(links), ship == F.col("_link_shipment"), "left")
        .withColumn("transaction_id", F.col("_link_transaction").cast(tx_type))
        .withColumn("derived_from_shipment", ship)
        .drop("_link_shipment", "_link_transaction")
    )
    return direct.unionByName(shipment_level)


def expand_shipment_rows(rows: DataFrame, links: DataFrame, shipment_col: str = "shipment_id") -> DataFrame:
    """Repeat rows that name a shipment once per link row, adding ``transaction_id``.

    Rows whose shipment has no link, or is NULL, keep one row with a NULL
    ``transaction_id``.
    """
    ship = F.col(shipment_col)
    named = (
        rows.where(ship.isNotNull())
        .join(link_pairs(links), ship == F.col("_link_shipment"), "left")
        .withColumn("transaction_id", F.col("_link_transaction"))
        .drop("_link_shipment", "_link_transaction")
    )
    link_type = links.schema[LINK_TRANSACTION].dataType
    unnamed = rows.where(ship.isNull()).withColumn("transaction_id", F.lit(None).cast(link_type))
    return named.unionByName(unnamed)
