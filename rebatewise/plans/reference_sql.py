"""DuckDB reference queries, an independent statement of what each query returns.

Each `sql/<query>.sql` file is a SELECT over the shared layer definitions in
`sql/_layers.sql`; `load` joins the two into one statement that runs against
the feed tables registered as views under their own names. The test suite
compares every Spark query that has such a file with its DuckDB result.
"""

from __future__ import annotations

from importlib import resources

# Edge whitespace in the Unicode sense, matching the Spark trim pattern.
EDGE_WHITESPACE_RE2 = (r"^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                       r"\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}"
                       r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$")


def _read(name: str) -> str:
    """Text of `sql/<name>.sql`; `name` may name a sub-folder, as in `timed/kpi_summary`."""
    parts = f"{name}.sql".split("/")
    return resources.files("rebatewise.plans").joinpath("sql", *parts).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("rebatewise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def available_with_run_time() -> list[str]:
    """Queries whose result carries the run time; their statements take it as `@RUN_TS@`."""
    folder = resources.files("rebatewise.plans").joinpath("sql", "timed")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_with_run_time(name: str, run_ts: str) -> str:
    """The statement of a run-time query, with the run time (ISO text) filled in."""
    return load(f"timed/{name}").replace("@RUN_TS@", run_ts)


def load(name: str) -> str:
    """The complete DuckDB statement for one query."""
    layers = "\n".join(line for line in _read("_layers").splitlines()
                       if not line.lstrip().startswith("--"))
    body = _read(name).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        body = body[4:].lstrip()
        statement = f"WITH {layers},\n{body}"
    else:
        statement = f"WITH {layers}\n{body}"
    return statement.replace("@EDGE@", EDGE_WHITESPACE_RE2)
