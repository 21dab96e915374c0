"""Expected-result SQL (DuckDB dialect) stating what each job returns, for testing the jobs.

Each ``<job>.sql`` file holds the final query of one job; ``_documents.sql`` holds the
shared steps over the landed documents that every query builds on. The queries run
against views named ``series_docs``, ``season_docs`` and ``episode_docs``.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "_documents.sql"


def names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


def query(name: str) -> str:
    """The full SQL of one job: the shared steps followed by the job's own query."""
    here = resources.files(__name__)
    shared = here.joinpath(_SHARED).read_text(encoding="utf-8")
    body = here.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared.rstrip()}\n{body}"
