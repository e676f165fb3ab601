"""Aggregate expressions available to roll-ups.

All of them ignore NULL and preserve infinities. When every input is NULL, a sum is 0 and the other
statistics are NULL. Undefined results, such as the variance of an infinite value, are also NULL.
Inputs must not contain NaN, which ``riskloom.operators.rollup.roll_up`` guarantees.
"""

from __future__ import annotations

from collections.abc import Mapping

from riskloom.functions.scalar import finite, first_match, number

# ``{x}`` is the input and ``{rows}`` an optional FILTER clause. Counts return NULL when the
# filter matches no rows, consistent with a left join against the filtered rows.
_AGGREGATES = {
    "min": "double(min({x}){rows})",
    "max": "double(max({x}){rows})",
    "mean": "nanvl(avg(double({x})){rows}, NULL)",
    "sum": "nanvl(sum(coalesce(double({x}), 0D)){rows}, NULL)",
    # Computes var_samp with the standard Welford update, so rounding matches pandas and DuckDB.
    "var": "nanvl(covar_samp({x}, {x}){rows}, NULL)",
    "size": "sum(1){rows}",
    "count": "sum(int({x} IS NOT NULL)){rows}",
    "nunique": "if(count(1){rows} > 0, count(DISTINCT {x}){rows}, NULL)",
}

# Aggregates of a 0/1 column, derived from the count of ``{ones}`` and the ``{total}`` row count.
_INDICATOR_AGGREGATES = {
    "min": "int({ones} = {total})",
    "max": "int({ones} > 0)",
    "mean": "try_divide({ones}, {total})",
    "sum": "{ones}",
    "var": "try_divide(double({ones}) * ({total} - {ones}), double({total}) * ({total} - 1))",
}


def aggregate(function: str, expression: str, where: str | None = None) -> str:
    """Aggregate the expression with ``function``, optionally filtering rows by ``where``."""
    if function not in _AGGREGATES:
        raise ValueError(
            f"unknown aggregate {function!r}; choose from {sorted(_AGGREGATES)}"
        )
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return _AGGREGATES[function].format(x=expression, rows=filter_clause)


def indicator_aggregate(function: str, ones_count: str, row_count: str) -> str:
    """Derive an aggregate of a 0/1 indicator from its count of ones and the total row count."""
    return _INDICATOR_AGGREGATES[function].format(
        ones=f"({ones_count})", total=f"({row_count})"
    )


def merge_aggregates(
    left: Mapping[str, str], right: Mapping[str, str]
) -> dict[str, str]:
    """Merge two sets of partial aggregates: min, max, mean, sum, var and count.

    A side whose count is 0 or NULL is ignored. Variances are combined with the pairwise formula of
    Chan, Golub and LeVeque (1979), which avoids the precision loss of the sum-of-squares method.
    """
    n_left, n_right = (f"coalesce({partial['count']}, 0)" for partial in (left, right))
    count = f"({n_left} + {n_right})"
    total = f"({left['sum']} + {right['sum']})"
    within = [
        f"if({p['count']} = 1, 0D, {p['var']} * ({p['count']} - 1))"
        for p in (left, right)
    ]
    delta = finite(f"{right['mean']} - {left['mean']}")
    between = f"pow({delta}, 2) * try_divide(double({n_left}) * {n_right}, {count})"
    combined = {
        "mean": f"try_divide({total}, {count})",
        "sum": total,
        "var": f"try_divide({within[0]} + {within[1]} + {between}, {count} - 1)",
    }
    merged = {
        "min": f"least({left['min']}, {right['min']})",
        "max": f"greatest({left['max']}, {right['max']})",
    }
    for name, expression in combined.items():
        empty_side_cases = [
            (f"{n_left} = 0", right[name]),
            (f"{n_right} = 0", left[name]),
        ]
        merged[name] = first_match(empty_side_cases, otherwise=number(expression))
    return merged | {"count": count}
