"""DuckDB statements stating what some jobs return, one ``<job>.sql`` file
each, over the input tables registered as views under their own names.

Statements that share building blocks (the snapshot dimensions, the label
joins) write them once in ``_*.sql`` fragments, spliced in where a statement
says ``-- include: <fragment>``.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include: "


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.startswith(_INCLUDE):
            out.append(_expand(_text(line[len(_INCLUDE):].strip() + ".sql")))
        else:
            out.append(line)
    return "\n".join(out)


def statement(job: str) -> str:
    """The statement for one job, fragments spliced in."""
    return _expand(_text(f"{job}.sql"))


def statements() -> dict[str, str]:
    """Every job that has a statement, by job name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: statement(n) for n in names}
