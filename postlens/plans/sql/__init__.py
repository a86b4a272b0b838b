"""DuckDB SQL stating the results of some jobs over the same tables, used to test them.

Each file is named for what it computes and reads the tables as views named after them.
"""

from pathlib import Path

FOLDER = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
