"""DuckDB statements that state what a job returns, for checking the jobs.

Each statement lives in a ``<job name>.sql`` file beside the module that
implements the job and reads the four sources as tables named ``chats``,
``chat_parts``, ``accounts`` and ``calendar_days``.  A statement may include
another job's statement as ``{name}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# ``{name}`` inside a statement stands for the whole statement of job ``name``.
_INCLUDE = re.compile(r"\{(\w+)\}")

_PACKAGE = Path(__file__).parent
_FOLDERS = ("plans", "operators", "sources", "streaming")


@cache
def reference_sql(name: str) -> str | None:
    """The statement for job ``name``, or None where SQL cannot state it."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), path.read_text())
    return None


def job_names_with_sql() -> list[str]:
    """Names of all jobs that have a statement, sorted."""
    names = set()
    for folder in _FOLDERS:
        names.update(path.stem for path in (_PACKAGE / folder).glob("*.sql"))
    return sorted(names)
