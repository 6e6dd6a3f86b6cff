"""Dumped lines read back as the rows they came from."""

import datetime as dt
import re

from storeworks.operators import dump
from storeworks.plans import catalog
from storeworks.sources.schema import BOOL, DATE, DOMAIN_TABLES, LONG, STORES, TS
from storeworks.sources.tables import load_db

SIGNS = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v", "\\": "\\"}


def _read(line, spec):
    """A plain reader of COPY's text format."""
    fields = line.split("\t")
    assert len(fields) == len(spec.columns)

    def value(text, kind):
        if text == "\\N":
            return None
        if kind == LONG:
            return int(text)
        if kind == BOOL:
            return {"t": True, "f": False}[text]
        if kind == DATE:
            return dt.date.fromisoformat(text)
        if kind == TS:
            assert not re.search(r"\.\d*0$", text)
            return dt.datetime.fromisoformat(text)
        return re.sub(r"\\(.)", lambda m: SIGNS[m[1]], text)

    return tuple(value(text, kind) for text, (_, kind) in zip(fields, spec.columns, strict=True))


def test_odd_texts_survive(spark):
    """Made-up rows with every sign that needs an escape."""
    at = dt.datetime(2026, 7, 1, 8, 30, 0, 120000)
    rows = [(1, "a\tb\nc\rd\be\ff\vg\\h", "", "\\N", True, at), (2, "\\t", None, " \u0435\u0308 ", False, at.replace(microsecond=0)),
            (3, "\\\\n\\", "\u2028\x85", None, None, None)]
    lines = [r[0] for r in spark.createDataFrame(rows, STORES.schema).select(dump.copy_line(STORES)).collect()]
    assert [_read(x, STORES) for x in lines] == rows
    assert lines[1].endswith("\tf\t2026-07-01 08:30:00")


def test_dump_holds_the_accepted_rows(spark, odd_dir):
    got = catalog.dump_database(spark, odd_dir).collect()
    counts = {r["table_name"]: r["n_accepted"] for r in catalog.load_database(spark, odd_dir).collect()}
    received, dumped = load_db(spark, odd_dir), {}
    for name, spec in DOMAIN_TABLES.items():
        rows = [_read(r["line"], spec) for r in got if r["table_name"] == name]
        assert len(rows) == counts[name] == len(set(rows))
        assert set(rows) <= {tuple(r) for r in received.table(name).collect()}
        dumped[name] = {r[0] for r in rows}
        for key in spec.foreign_keys:
            at = spec.column_names.index(key.column)
            assert {r[at] for r in rows} - {None} <= dumped[key.parent]


def test_declarations_are_sql_with_parents_first():
    import duckdb

    script = dump.declarations().replace("GENERATED BY DEFAULT AS IDENTITY ", "").replace(" ON DELETE CASCADE", "")
    con = duckdb.connect()
    con.execute(script)
    assert {r[0] for r in con.execute("SHOW TABLES").fetchall()} == set(DOMAIN_TABLES)
