"""Extracting HTML tables from fetched pages.

Pages arrive as rows with an ``html`` text column.  Parsing is a small
per-page helper (the standard library's ``html.parser``) run as an
Arrow-batched pandas UDF, so pages are parsed in parallel where they
live; each page yields the body rows of its first matching table, which
Spark then explodes into one row per table row.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


# Ship this module's code with the UDF so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TableRows(HTMLParser):
    """Collects the <tbody> rows of the first <table> with a given class.

    A cell's text is its text fragments (entities decoded) each stripped
    of surrounding white space and joined with nothing.  Tags inside a
    cell are ignored; tables nested in the target table add their text to
    the enclosing cell.
    """

    def __init__(self, table_class: str):
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.state = "searching"  # searching -> inside -> done
        self.depth = 0            # table nesting depth inside the target
        self.in_body = False
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.rows: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        if self.state == "searching":
            if tag == "table" and dict(attrs).get("class") == self.table_class:
                self.state, self.depth = "inside", 1
            return
        if self.state != "inside":
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tbody":
            self.in_body = True
        elif self.depth == 1 and self.in_body and tag == "tr":
            self._close_row()
            self.row = []
        elif self.depth == 1 and self.row is not None and tag == "td":
            self._close_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.state = "done"
        elif self.depth == 1 and tag == "td":
            self._close_cell()
        elif self.depth == 1 and tag == "tr":
            self._close_row()
        elif self.depth == 1 and tag == "tbody":
            self._close_row()
            self.in_body = False

    def handle_data(self, data):
        if self.state == "inside" and self.cell is not None:
            self.cell.append(data.strip())

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def table_body_rows(html: str | None, table_class: str) -> list[list[str]]:
    """Body rows (lists of cell texts) of the first table with ``table_class``."""
    if html is None:
        return []
    parser = _TableRows(table_class)
    parser.feed(html)
    parser.close()
    if parser.state == "inside":
        parser._close_row()
    return parser.rows


def _rows_udf(table_class: str):
    @pandas_udf("array<array<string>>")
    def rows(html: pd.Series) -> pd.Series:
        return html.map(lambda h: table_body_rows(h, table_class))

    return rows


def extract_table_rows(
    pages: DataFrame,
    table_class: str,
    id_col: str = "page_id",
    html_col: str = "html",
    names: tuple[str, ...] = (),
) -> DataFrame:
    """One row per body row: ``id_col, row_no`` (from 1) and ``cells``.

    ``names`` gives positional names to the first cells; a shorter row
    leaves the rest NULL.  Pages without a matching table give no rows.
    """
    parsed = pages.select(F.col(id_col), _rows_udf(table_class)(F.col(html_col)).alias("__rows"))
    exploded = parsed.select(F.col(id_col), F.posexplode("__rows").alias("__pos", "cells"))
    named = [F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)]
    return exploded.select(
        F.col(id_col),
        (F.col("__pos") + 1).cast("int").alias("row_no"),
        *named,
        F.col("cells"),
    )
