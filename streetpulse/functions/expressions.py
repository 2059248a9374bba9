"""Helpers that avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_struct_sql(**fields: object) -> str:
    """Build a SQL ``named_struct`` from field names and SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let_sql(bindings: dict[str, str], body: str) -> str:
    """Build SQL that evaluates each binding once, in order, and then ``body``, which references them by name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator for use in ``select`` or ``withColumn``.

    Catalyst inlines a projected expression into every downstream filter that references it. It does not push
    those filters through a generator, so a wrapped parse or search is evaluated once per row.
    """
    return F.explode(F.array(expr))
