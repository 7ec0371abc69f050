"""DuckDB reference queries for the relational jobs. The tests compare each job's output against its query.

Each file contains one query over the input tables and assumes a UTC session. Its ``-- uses:`` line lists
its dependencies. NaN checks use string comparison because Parquet statistics exclude NaN, which leads
DuckDB to infer that ``isnan`` is false.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the names of all reference queries, including intermediate ones."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    query = files(__name__).joinpath(f"{name}.sql").read_text()
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dependency} AS (\n{build_query(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
