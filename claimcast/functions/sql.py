"""SQL string builders for expressions that span all columns of a wide table.

Parsing one SQL string takes a single JVM call, whereas building the same expression from
``Column`` objects takes thousands.
"""

import math
import re
from collections.abc import Iterable, Sequence

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ ]*")


def name(column: str) -> str:
    """Quote a column name with backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoding unsafe values so parser settings cannot alter them."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float) -> str:
    """Build a full-precision double literal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def is_finite(column: str) -> str:
    """Build a predicate: true for finite values, false for NaN and infinity, null for null."""
    return f"abs(double({name(column)})) < double('inf')"


def finite_or_null(column: str) -> str:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(column)}, double({name(column)}), NULL)"


def all_of(conditions: Sequence[str]) -> str:
    """Combine the conditions with AND."""
    return _combine_balanced("AND", conditions or ["true"])


def any_of(conditions: Sequence[str]) -> str:
    """Combine the conditions with OR."""
    return _combine_balanced("OR", conditions or ["false"])


def sum_of(terms: Sequence[str]) -> str:
    """Sum the terms. The result is null if any term is null."""
    return _combine_balanced("+", terms or ["0"])


def split_codegen_methods(expression: str) -> str:
    """Wrap an expression so that Spark compiles it into many small methods, with the same result.

    Whole-stage codegen compiles a long expression into a single method, and the JVM does not
    JIT-compile methods over 8,000 bytes. Adding any lambda makes Spark split the code instead.
    """
    return f"IF(forall(array(true), _always -> _always), {expression}, NULL)"


def _combine_balanced(operator: str, terms: Sequence[str]) -> str:
    """Combine terms as a balanced tree; long chains are slow to plan and can overflow the stack."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_combine_balanced(operator, terms[:mid])} {operator} {_combine_balanced(operator, terms[mid:])})"
