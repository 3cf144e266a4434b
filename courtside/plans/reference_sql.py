"""Reference SQL kept beside the jobs: standard SQL statements of what some
jobs return, over the extracts registered as views under their table names.

Tests run them in an embedded SQL engine and compare with the Spark jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder; ``{other}`` in it stands for the text of ``other.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return re.sub(r"\{(\w+)\}", lambda part: load_sql(part[1]), fh.read())
