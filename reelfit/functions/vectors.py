"""Fixed-length numeric arrays computed element-wise within whole-stage code generation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def array_of_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions, which may be aggregates.

    Unlike ``transform`` and ``zip_with``, unrolled expressions stay inside whole-stage code
    generation. Passing them as a single string also saves hundreds of JVM calls.
    """
    return expr(f"array({', '.join(exprs)})")


def double(number: float | None) -> str:
    """Format ``number`` as a SQL double literal. A bare ``0.1`` would be parsed as a decimal."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"
