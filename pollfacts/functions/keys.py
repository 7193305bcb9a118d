"""Resolution of polymorphic keys and status vocabularies.

A session names its target through two nullable keys (terminal, shipping line)
and its entity through two more (transaction, shipment).  The rules here turn
each pair into one (type, id) pair.  A container event names its polling
channel through its ``source``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session status codes, compared exactly (case-sensitive).
COMPLETED = "COMPLETED"
NO_DATA_FOUND = "NO_DATA_FOUND"
IN_PROGRESS = "IN_PROGRESS"
FAILED_STATUSES = ("FAILED", "ABORTED")
# Sessions that reached a verdict: the candidates for crediting an event.
USABLE_STATUSES = (COMPLETED, NO_DATA_FOUND)

# Event source -> polling channel.  Exact matches only: other case, extra
# blanks and unknown sources map to no channel.
SOURCE_SCOPES = {
    "shipping line": "SSL",
    "individual gate": "GATE",
    "bulk gate": "GATE",
    "pickup": "PICKUP",
}
# The one source whose target is the shipping line rather than the terminal.
SHIPPING_LINE_SOURCE = "shipping line"


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def target_type(terminal_id: str | Column = "terminal_id") -> Column:
    """'terminal' when a terminal is named, else 'shipping_line' (also when neither is)."""
    return F.when(_c(terminal_id).isNotNull(), F.lit("terminal")).otherwise(F.lit("shipping_line"))


def target_id(
    terminal_id: str | Column = "terminal_id", shipping_line_id: str | Column = "shipping_line_id"
) -> Column:
    """The terminal id if set, else the shipping-line id; the terminal wins when both are set."""
    return F.coalesce(_c(terminal_id), _c(shipping_line_id))


def entity_type(transaction_id: str | Column = "transaction_id") -> Column:
    """'transaction' when a transaction is named, else 'shipment' (also when neither is)."""
    return F.when(_c(transaction_id).isNotNull(), F.lit("transaction")).otherwise(F.lit("shipment"))


def entity_id(
    transaction_id: str | Column = "transaction_id", shipment_id: str | Column = "shipment_id"
) -> Column:
    """The transaction id if set, else the shipment id; the transaction wins when both are set."""
    return F.coalesce(_c(transaction_id), _c(shipment_id))


def is_completed(status: str | Column = "status") -> Column:
    """TRUE for status exactly 'COMPLETED', FALSE otherwise (NULL status included)."""
    return F.coalesce(_c(status) == F.lit(COMPLETED), F.lit(False))


def event_scope(source: str | Column = "source") -> Column:
    """Polling channel of an event source; NULL for any source outside the vocabulary."""
    return F.coalesce(*[F.when(_c(source) == name, F.lit(scope)) for name, scope in SOURCE_SCOPES.items()])


def event_target_id(
    source: str | Column = "source",
    shipping_line_id: str | Column = "shipping_line_id",
    terminal_id: str | Column = "terminal_id",
) -> Column:
    """Shipping line for 'shipping line' events, else the terminal; no fallback when NULL."""
    return F.when(_c(source) == F.lit(SHIPPING_LINE_SOURCE), _c(shipping_line_id)).otherwise(
        _c(terminal_id)
    )
