"""The queries' results stated in DuckDB SQL, over views named after the inputs. The tests compare the two.

A .sql file lists the other files that it reads as tables on a line that starts with ``-- uses:``.
NaN is recognised by its text, because DuckDB drops a numeric test for it when Parquet statistics do not show one.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

DEFINITIONS_DIR = Path(__file__).parent


def load(*folders: Path) -> dict[str, str]:
    """Every .sql file under ``folders`` by its name, as a statement that runs on its own."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }
    uses = {
        name: " ".join(re.findall("^-- uses:(.*)", text, re.MULTILINE)).split()
        for name, text in texts.items()
    }
    needs: dict[str, list[str]] = {}
    for name in TopologicalSorter(uses).static_order():
        needs[name] = [
            *dict.fromkeys(part for used in uses[name] for part in needs[used]),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{part} AS (\n{texts[part]})" for part in parts)
        + f"\nSELECT * FROM {name}"
        for name, parts in needs.items()
    }
