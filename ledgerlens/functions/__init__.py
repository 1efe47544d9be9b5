"""Column-expression helpers shared by the operators."""

from ledgerlens.functions.scalar import (
    coalesce_zero,
    decimal_comma_double,
    finite_or_null,
    is_missing,
    lenient_date,
    nan_to_null,
    safe_div,
    safe_log,
)
