"""Column expressions for the landed order rows, shared by steps and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.casting import to_double

# A text that no data holds, as each process draws it anew.
_LAST = str(uuid.uuid4())

# Declared shape of the ``props`` JSON object.
PROPS_SCHEMA = (
    "promo: string, n_items: bigint, gift: boolean, tags: array<string>, "
    "ship: struct<method: string, days: bigint>"
)
# Declared shape of the ``order_lines`` JSON array.
ORDER_LINES_SCHEMA = "array<struct<sku: string, qty: int, unit_price: string>>"


def norm_text(c: Column) -> Column:
    """Spaces trimmed and upper-cased; NULL stays NULL and '' stays ''."""
    return F.upper(F.trim(c))


def customer_key(c: Column) -> Column:
    """Trimmed, upper-cased customer reference; NULL when NULL or empty."""
    k = norm_text(c)
    return F.when(k != F.lit(""), k)


def order_key(c: Column) -> Column:
    """Order id with spaces trimmed; NULL when NULL or empty."""
    k = F.trim(c)
    return F.when(k != F.lit(""), k)


def is_one_json_value(c: Column) -> Column:
    """Whether a text is a single JSON value, with nothing before or after it.

    The text is read as all but the last element of an array.  It cannot close that array early, as it does not know the last element.
    """
    elements = F.from_json(F.concat(F.lit("["), c, F.lit(f',"{_LAST}"]')), "array<string>")
    return (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == _LAST)


def whole_json(c: Column, schema: str) -> Column:
    """A JSON value of exactly the declared kind; NULL also where other text follows it."""
    return F.when(is_one_json_value(c), F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), f"v {schema}").getField("v"))


def parsed_props(c: Column) -> Column:
    """``props`` parsed with its declared shape; NULL unless it is a JSON object."""
    return F.when(F.json_object_keys(c).isNotNull(), whole_json(c, f"struct<{PROPS_SCHEMA}>"))


def amount_value(c: Column) -> Column:
    return to_double(c)
