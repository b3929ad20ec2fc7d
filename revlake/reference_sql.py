"""Reference SQL kept beside the jobs as an independent statement of results.

Each ``<name>.sql`` file in the package computes, in plain SQL over the raw
tables registered as views under their own names, what the job ``<name>``
returns with default parameters. The test-suite runs them on DuckDB and
compares. They document intent; the jobs never execute them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL text, for every ``.sql`` in the package."""
    out: dict[str, str] = {}

    def walk(node) -> None:
        for child in node.iterdir():
            if child.is_dir() and not child.name.startswith("__"):
                walk(child)
            elif child.name.endswith(".sql"):
                out[child.name[:-4]] = child.read_text(encoding="utf-8")

    walk(resources.files("revlake"))
    return dict(sorted(out.items()))
