"""Reference SQL kept beside the operators.

Each ``operators/<name>.sql`` states in plain SQL what the job ``<name>``
returns on the standard parameters, over the tables registered as views under
their own names.  Tests run it on an independent engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    out = {}
    for sub in ("operators", "streaming"):
        for p in sorted((_HERE / sub).glob("*.sql")):
            out[p.stem] = p.read_text(encoding="utf-8")
    return out
