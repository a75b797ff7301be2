"""Reports and audits as lazy DataFrames over :class:`~callscope.sources.CallTables`."""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement (for an embedded SQL engine over the same tables) stating what ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
