"""Reference SQL for the jobs whose result plain SQL can state.

Each `<job name>.sql` file beside the job modules is DuckDB SQL over the
stored tables registered as views under their own names; the tests compare
the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLES = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
