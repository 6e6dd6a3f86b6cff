"""A dump of the domain tables that PostgreSQL loads with COPY.

Rows become lines on the cluster, one set of text files per table; only the
declarations, which do not grow with the data, are put together as one text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schema import BOOL, DATE, DOMAIN_TABLES, LONG, NOW, STR, TS, TableSpec

#: Signs that COPY's text format writes as a backslash and a letter; the backslash itself comes first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\b": "\\b", "\f": "\\f", "\v": "\\v"}
NULL = "\\N"
SQL_TYPES = {LONG: "bigint", STR: "text", BOOL: "boolean", DATE: "date", TS: "timestamp"}


def copy_line(spec: TableSpec) -> Column:
    """A row as one line: all columns in the table's order, with tabs between."""
    def field(name: str, kind) -> Column:
        value = F.col(name)
        if kind == STR:
            value = reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), value)
        elif kind == BOOL:
            value = F.substring(value.cast("string"), 1, 1)
        return F.coalesce(value.cast("string"), F.lit(NULL))

    return F.concat_ws("\t", *[field(name, kind) for name, kind in spec.columns])


def declaration(spec: TableSpec) -> str:
    """The CREATE TABLE statement with every rule that accepted rows keep."""
    def quoted(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    def default(value: object) -> str:
        return "CURRENT_TIMESTAMP" if value == NOW else quoted(value) if isinstance(value, str) else str(value).lower()

    parents = {key.column: key for key in spec.foreign_keys}
    lines = []
    for name, kind in spec.columns:
        parts = [name, f"varchar({spec.lengths[name]})" if name in spec.lengths else SQL_TYPES[kind]]
        if name == spec.key:
            parts.append("GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY")
        else:
            parts += ["NOT NULL"] * (name in spec.required) + ["UNIQUE"] * (name in spec.unique)
        if name in spec.defaults:
            parts.append(f"DEFAULT {default(spec.defaults[name])}")
        if name in spec.enums:
            parts.append(f"CHECK ({name} IN ({', '.join(map(quoted, spec.enums[name]))}))")
        if name in parents:
            parts.append(f"REFERENCES {parents[name].parent} ({DOMAIN_TABLES[parents[name].parent].key})"
                         + " ON DELETE CASCADE" * parents[name].cascade)
        lines.append("  " + " ".join(parts))
    return f"CREATE TABLE {spec.name} (\n" + ",\n".join(lines) + "\n);"


def declarations() -> str:
    """All tables, parents first."""
    return "\n\n".join(map(declaration, DOMAIN_TABLES.values()))


def next_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """One statement per table that sets the id its next new row gets."""
    def statement(name: str, rows: DataFrame) -> DataFrame:
        free = (F.coalesce(F.max(DOMAIN_TABLES[name].key), F.lit(0)) + 1).cast("string")
        return rows.agg(F.concat(F.lit(f"ALTER TABLE {name} ALTER COLUMN {DOMAIN_TABLES[name].key} RESTART WITH "),
                                 free, F.lit(";")).alias("line"))

    return reduce(DataFrame.unionByName, [statement(name, rows) for name, rows in tables.items()])
