"""Fill-in-the-middle texts against a plain version, and the round trip back."""

from __future__ import annotations

import hashlib
import re

from parcela.llm import infill, queries

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(doc_id, text, rate=50, suffix_first=80):
    """Form, units, part lengths and output, by list slices."""
    text = text or ""
    units = UNITS.findall(text)
    digits = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, some, order = (int(digits[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or some % 100 >= rate:
        return len(units), "plain", None, None, text
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, i), (i, j), (j, None)))
    if order % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# made-up texts with odd blanks, wide signs, marks and parts of marks
TEXTS = ["", None, " ", "\n\n", "a", " a", "a ", "  one\ttwo \x0b\x0c three\r\n ", "é😀 ß x   y", "has <P> inside", "<S", "<M >", "S> <",
         "<<P P>> <", "word " * 3000]


def test_texts_equal_plain_version_and_come_back(spark):
    rows = [(k if k % 50 else None, TEXTS[k % len(TEXTS)], "x") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n string")
    found = infill.fill_in_middle(docs).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(((k, *_plain(k, t)) for k, t, _ in rows), key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    texts = {}
    for k, t, _ in rows:
        texts.setdefault(k, set()).add(t or "")
    assert all(bytes(infill.restore(r.output.encode(), r.form)).decode() in texts[r.doc_id] for r in found)


def test_empty_table(spark):
    assert infill.infill_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_job_on_all_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = [(r.doc_id, *_plain(r.doc_id, r.text)[:4], sha(_plain(r.doc_id, r.text)[4]), sha(r.text or "")) for r in docs]
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in queries.infilled_documents(spark, odd).collect())
