"""The filter audit against applying every order of filters document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from sluice.llm import filter_audit
from sluice.scratch import Scratch

SCHEMA = "doc_id long, text string, source string, part string, fails string"


def made_up_rows() -> list[tuple]:
    """Made-up documents that fail many combinations of filters, with copies and odd rows."""
    rng = random.Random(3)
    rows = [(1, None, None), (2, "", "a"), (3, None, ""), (4, " \n\t ", "a"), (4, " \n\t ", "a"), (4, "other", "b")]
    for i in range(5, 160):
        pool = [rng.choice("abcdeXYZ") + str(n) for n in range(rng.choice([3, 40, 200]))]
        text = rng.choice([" ", "\n", "  "]).join(rng.choice(pool) for _ in range(rng.choice([5, 49, 50, 51, 90])))
        rows.append((i, text + rng.choice(["", "", " $", "|"]), rng.choice([None, "a", "b", ""])))
    return rows + [(200 + i, rows[rng.randrange(len(rows))][1], "b") for i in range(60)]


def failed(text: str, doc_id: int, first: dict[str, int]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, bad in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": first[text] < doc_id,
    }.items() if bad)


def test_every_order_is_counted_as_if_it_had_run(spark):
    rows = made_up_rows()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 260, 2)} | {7: (1, True)}
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = [(i, source or "", failed(text or "", i, first)) for i, text, source in rows]
    wanted: dict[tuple, Counter] = {}
    for part in {p for _, p, _ in judged}:
        removals = Counter()
        for order in permutations("ABCDE"):
            left = [(i, bad) for i, p, bad in judged if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                wanted[part, "".join(order), step] = [
                    len(left), len(out), sum(name in d[1] for d in gone),
                    sum(d[1] == name for _, p, b in judged if p == part for d in [(0, b)]),
                    sum(labels.get(d[0], (0, 0))[0] for d in out), sum(bool(labels.get(d[0], (0, 0))[1]) for d in out)]
                gone += out
                removals[name] += len(out)
        for (p, order, step), numbers in wanted.items():
            if p == part:
                numbers.append(removals[order[step - 1]])

    documents = spark.createDataFrame([(*r, "taken", "taken") for r in rows], SCHEMA).repartition(4)
    table = spark.createDataFrame([(i, g, int(t)) for i, (g, t) in labels.items()] * 2, "doc_id long, good int, toxic int")
    scratch = Scratch(spark, "test")
    kept, failing = filter_audit.judge_documents(documents, scratch)
    found = filter_audit.audit_filters(
        kept, failing, {"good": table.filter("good = 1"), "toxic": table.filter("toxic = 1")}, "ABCDE", scratch).collect()
    assert {(r["part"], r["filter_order"], r["step"]): [
        r[c] for c in ("kept", "removed", "redundant", "unique_fails", "lost_good", "lost_toxic", "shapley")
    ] for r in found} == wanted
    assert len(found) == len(wanted)


def test_documents_that_fail_nothing_and_empty_tables(spark):
    scratch = Scratch(spark, "test")
    fine = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), "s")], "doc_id long, text string, source string")
    rows = filter_audit.audit_filters(*filter_audit.judge_documents(fine, scratch), {}, "ABCDE", scratch).collect()
    assert len(rows) == 600 and {(r["kept"], r["removed"], r["shapley"]) for r in rows} == {(1, 0, 0)}
    none = fine.filter(F.lit(False))
    assert filter_audit.audit_filters(*filter_audit.judge_documents(none, scratch), {}, "ABCDE", scratch).collect() == []
