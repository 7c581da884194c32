"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, struct, transform, xxhash64

from wattloom.operators.columns import quoted


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes documents even when ids are null or duplicated."""
    return xxhash64("doc_id", text_or_empty()).alias("row_key")


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct(*map(quoted, docs.columns)).alias("row")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
