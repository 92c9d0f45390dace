"""Independent reference queries for cross-checking job results, in DuckDB SQL over the raw tables.

Each ``sql/<name>.sql`` is stored next to the job it checks and shares no code with it. A file can
declare dependencies on other files with a line such as ``-- uses: clean_loans, macro_months``.
"""

from importlib.resources import files

_PACKAGES = ("riskloom.plans", "riskloom.streaming")
_DEPENDENCY_PREFIX = "-- uses:"


def load_crosscheck_sql(name: str) -> str:
    """Load the named query with its dependencies inlined."""
    return prepend_dependency_ctes(_read(name))


def prepend_dependency_ctes(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as common table expressions."""
    definitions: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _parse_dependencies(sql):
            if name not in definitions:
                collect_dependencies(definition := _read(name))
                definitions[name] = definition

    collect_dependencies(query)
    if not definitions:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _parse_dependencies(sql: str) -> list[str]:
    lines = (
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    return [name.strip() for line in lines for name in line.split(",")]


def _read(name: str) -> str:
    for package in _PACKAGES:
        if (path := files(package) / "sql" / f"{name}.sql").is_file():
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"There is no SQL named {name}")
