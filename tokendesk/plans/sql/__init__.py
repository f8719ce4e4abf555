"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

Each ``<query>.sql`` holds one final SELECT over the raw tables, which must be visible under their
table names. Its first line, ``-- uses: a, b``, names the shared common table expressions it builds
on; each lives in ``cte_<name>.sql`` as ``name AS (...)`` and may itself use others.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("cte_")
    )


def statement(query: str) -> str:
    """The full SQL of ``query``: its shared expressions in dependency order, then its SELECT."""
    body = _text(f"{query}.sql")
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _uses(_text(f"cte_{name}.sql")):
            visit(dep)
        order.append(name)

    for dep in _uses(body):
        visit(dep)
    if not order:
        return body
    ctes = ",\n".join(_without_header(_text(f"cte_{n}.sql")) for n in order)
    return f"WITH {ctes}\n{_without_header(body)}"


def _without_header(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines)
