"""Named jobs: each function takes (spark, root) and returns the job's DataFrame.

``root`` is the folder holding the source tables as ``<name>.parquet``.  Jobs
that must leave a table behind also have a ``write_*`` form taking an output
path.  The ``.sql`` files beside the modules state, in plain SQL over the
source tables, what several of these jobs return; the tests compare the two.
"""

import os

SQL_DIR = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns.

    A file may start with ``-- uses: a, b``: the statements of those jobs are
    then bound as common table expressions named ``a`` and ``b``.
    """
    text = _read(name)
    deps = _uses(text)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{reference_sql(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS result"
