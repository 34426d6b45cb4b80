"""What the queries return, stated once more as plain DuckDB SQL. The tests compare the two.

A statement reads the landed tables, and other statements, by name. DuckDB divides decimals as doubles,
so quotients are multiplied by ``1 + 1e-14`` before rounding to keep exact halves going away from zero.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """The names of all statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load(name: str) -> str:
    """One statement, made self-contained."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(statement: str) -> str:
    """Put the statements that ``statement`` reads before it, as common table expressions."""
    known, definitions = set(names()), {}

    def define_inputs(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in known and name not in definitions:
                body = files(__name__).joinpath(f"{name}.sql").read_text()
                define_inputs(body)
                definitions[name] = body

    define_inputs(statement)
    definitions["result"] = statement
    tables = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in definitions.items())
    return f"WITH {tables}\nSELECT * FROM result"
