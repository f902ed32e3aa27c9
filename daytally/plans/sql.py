"""Loader for the DuckDB statements that state what some jobs return.

The ``.sql`` files beside the jobs are independent formulations used by the
tests to check the Spark plans on the landed tables; a file may include
another with ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load_sql(m.group(1)), text)
