"""What the named queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

Each file holds one ``SELECT`` over the data set's tables. A first line such as ``-- uses: a, b`` names other
files whose results it reads.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """The names of all statements, those that only serve others included."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """The named statement, preceded by all that it uses."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_read_sql(step)})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    used = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [*(step for other in used for step in _resolve_dependencies(other)), name]
        )
    )
