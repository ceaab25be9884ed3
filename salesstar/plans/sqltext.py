"""Fragments for the reference SQL kept beside each query.

Each query carries a DuckDB statement of its result, used by the tests to
check the Spark plan independently.  DuckDB divides decimals in binary
floating point, so a quotient lying exactly on a half (4710.105) may round
the wrong way; :func:`exact_round` rounds such quotients with integer
arithmetic instead.
"""


def exact_round(num: str, den: str, places: int = 2, scale: int = 1) -> str:
    """SQL for ``round(num * scale / den, places)`` half away from zero, exactly.

    ``num`` and ``den`` are SQL expressions with at most two decimal places
    (money or counts).  Null inputs give null; the caller guards ``den = 0``.
    """
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {scale * 10 ** places})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {10 ** places})")
