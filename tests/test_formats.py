"""Format drift against counting every file's formats in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from sluice.entrypoints import housing as Q
from sluice.operators.formats import format_drift
from sluice.sources.tables import read_table
from tests.conftest import data_dir


def shape(value: str | None) -> str | None:
    return None if value is None else re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", value))


def drift(rows: list[dict], columns: list[str]) -> dict:
    landed, out = {}, {}
    for r in rows:
        landed[r["src_file"]] = min(r["loaded_at"], landed.get(r["src_file"], r["loaded_at"]))
    for column in columns:
        mixes = defaultdict(Counter)
        for r in rows:
            mixes[r["src_file"]][shape(r[column])] += 1
        for file, own in mixes.items():
            earlier = sum((m for f, m in mixes.items() if landed[f] < landed[file]), Counter())
            lines, every = sum(own.values()), sum(earlier.values())
            out[file, column] = (lines, None, None) if not every else (
                lines, sum(n for f, n in own.items() if f not in earlier),
                pytest.approx(sum(abs(own[f] / lines - earlier[f] / every) for f in own | earlier) / 2, abs=1e-9))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_of_the_owner_lines(spark, scale):
    lines = read_table(spark, data_dir(scale), "owner_lines")
    columns = ["acct", "ln_num", "name", "aka", "pct_own"]
    found = {(r["src_file"], r["column_name"]): tuple(r)[2:] for r in format_drift(lines).collect()}
    assert found == drift([r.asDict() for r in lines.collect()], columns)


def test_both_tables_are_reported_whole(spark):
    found = Q.delivery_format_drift(spark, data_dir("sf0.001")).collect()
    assert {r["table_name"] for r in found} == {"property_rolls", "owner_lines"}
    assert len({(r["table_name"], r["src_file"], r["column_name"]) for r in found}) == len(found)
