"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` reads the landing tables as views named ``customer_lines``,
``product_files`` and ``order_rows``.  Queries over current orders refer to
``f``, defined once in ``current_orders.sql``.  Money is summed in integer
cents and rounded half away from zero in integer arithmetic, matching the
jobs' exact decimal arithmetic.
"""

from __future__ import annotations

from importlib import resources

# A query's first line may list the shared fragments it reads.  Each fragment
# is bound to a short name and may itself read earlier fragments.
_USES = "-- uses:"
FRAGMENTS = {
    "current_orders": ("f", []),
    "parsed_customers": ("pc", []),
    "product_landings": ("pl", []),
    "parsed_products": ("pp", []),
    "cleaned_products": ("cp", ["parsed_products"]),
    "current_products": ("p", ["cleaned_products"]),
}


def _with_dependencies(names: list[str]) -> list[str]:
    ordered: list[str] = []
    for name in names:
        for dep in _with_dependencies(FRAGMENTS[name][1]) + [name]:
            if dep not in ordered:
                ordered.append(dep)
    return ordered


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# Jobs stated as a query over another job's reference result, named ``base``.
DERIVED = {
    "top_growing_products": ("product_revenue_growth",
                             "SELECT * FROM base WHERE product_status = 'Growing'"),
    "top_declining_products": ("product_revenue_growth",
                               "SELECT * FROM base WHERE product_status = 'Declining'"),
    "rfm_revenue_concentration": ("rfm_segmentation", """
        SELECT customer_segment,
               CAST(SUM(mc) AS DOUBLE) / 100 AS segment_revenue,
               COUNT(*) AS customers,
               CAST((20000 * COUNT(*) + SUM(COUNT(*)) OVER ()) // (2 * SUM(COUNT(*)) OVER ()) AS DOUBLE) / 100
                 AS customer_segment_pct,
               CAST((20000 * SUM(mc) + SUM(SUM(mc)) OVER ()) // (2 * SUM(SUM(mc)) OVER ()) AS DOUBLE) / 100
                 AS revenue_pct
        FROM (SELECT *, CAST(round(monetary * 100) AS HUGEINT) AS mc FROM base)
        GROUP BY customer_segment"""),
}


def reference_sql(name: str) -> str:
    """Complete SQL for job ``name``."""
    if name in DERIVED:
        inner, outer = DERIVED[name]
        return f"WITH base AS ({reference_sql(inner)})\n{outer.strip()}"
    body = _text(name)
    if not body.startswith(_USES):
        return body
    first, _, query = body.partition("\n")
    used = _with_dependencies([u.strip() for u in first[len(_USES):].split(",")])
    ctes = ",\n".join(f"{FRAGMENTS[u][0]} AS (\n{_text(u)}\n)" for u in used)
    query = query.lstrip()
    if query[:4].upper() == "WITH":
        return f"WITH {ctes},\n{query[4:].lstrip()}"
    return f"WITH {ctes}\n{query}"


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted([n for n in names if n not in FRAGMENTS] + list(DERIVED))
