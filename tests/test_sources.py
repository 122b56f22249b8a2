"""Source, corpus and chunking jobs checked against plain-Python versions
computed from the same Parquet files."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import os

import pandas as pd
import pytest
from qalens.plans import sources
from qalens.sources import collection, csv_sheets

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def py_sheets(folder):
    """file_path -> (header, [records as lists of values])."""
    lines = _table(folder, "csv_lines").sort_values(["file_path", "line_no"])
    out = {}
    for path, grp in lines.groupby("file_path", sort=True):
        text = "\n".join(grp["line"].tolist())
        rows = []
        # csv.reader reports whether a field was quoted only through QUOTE_NONE
        # tricks, so parse with a small explicit state machine instead.
        for rec in _split_records(text):
            rows.append(rec)
        out[path] = (rows[0], rows[1:])
    return out


def _split_records(text):
    records, fields, buf, quoted, inq, i = [], [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if inq:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    inq = False
            else:
                buf.append(ch)
        elif ch == '"' and not buf:
            inq, quoted = True, True
        elif ch == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted = [], False
        elif ch == "\n":
            fields.append(("".join(buf), quoted))
            records.append(fields)
            fields, buf, quoted = [], [], False
        else:
            buf.append(ch)
        i += 1
    fields.append(("".join(buf), quoted))
    records.append(fields)
    return records


def _value(field):
    text, quoted = field
    return text if quoted or text not in MISSING else None


def test_ingest_csv_sheets(spark, medium_dir):
    got = sorted(tuple(r) for r in sources.ingest_csv_sheets(spark, medium_dir).collect())
    exp = []
    for path, (header, recs) in py_sheets(medium_dir).items():
        names = [h[0] for h in header]
        for rno, rec in enumerate(recs, start=1):
            for fno, f in enumerate(rec, start=1):
                exp.append((path, rno, fno, names[fno - 1] if fno <= len(names) else None, _value(f)))
    assert got == sorted(exp, key=lambda t: tuple("" if v is None else v for v in t)) or \
        sorted(got, key=str) == sorted(exp, key=str)


def py_csv_lines(folder):
    out = {}
    for path, (header, recs) in py_sheets(folder).items():
        names = [h[0] for h in header]
        out[path] = [" | ".join(
            f"{n}={_value(rec[i]) if i < len(rec) and _value(rec[i]) is not None else 'nan'}"
            for i, n in enumerate(names)) for rec in recs]
    return out


def test_csv_rows_to_text(spark, medium_dir):
    got = sorted(tuple(r) for r in sources.csv_rows_to_text(spark, medium_dir).collect())
    exp = sorted((p, i + 1, line) for p, lines in py_csv_lines(medium_dir).items()
                 for i, line in enumerate(lines))
    assert got == exp


def py_pdf_texts(folder):
    pages = _table(folder, "pdf_pages").sort_values(["file_path", "page_no"])
    out = {}
    for path, grp in pages.groupby("file_path"):
        used = [t for t in grp["text"].tolist() if t is not None and t != ""]
        if used:
            out[path] = (len(used), "".join(t + "\n" for t in used))
    return out


def test_assemble_pdf_text(spark, medium_dir):
    got = {r.file_path: (r.pages, r.text) for r in sources.assemble_pdf_text(spark, medium_dir).collect()}
    assert got == py_pdf_texts(medium_dir)


def test_scan_pdf_pages(spark, medium_dir):
    pages = _table(medium_dir, "pdf_pages")
    got = sources.scan_pdf_pages(spark, medium_dir).collect()
    ok = [r for r in got if r.ok]
    bad = [r for r in got if not r.ok]
    assert len(ok) == int((pages["text"].notna() & (pages["text"] != "")).sum())
    assert len(bad) == int(pages["text"].isna().sum())
    assert all(r.text is None for r in bad)


def _render(v):
    if v is None:
        return "None"
    if v is True:
        return "True"
    if v is False:
        return "False"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def py_doc_text(body):
    try:
        raw = json.loads(body, parse_float=lambda t: t, parse_int=lambda t: t)
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    lines = []
    for k, v in doc.items():
        if k == "_id" and isinstance(v, dict) and "$oid" in v:
            lines.append(f"{k}={v['$oid']}")
        elif isinstance(v, (dict, list)):
            lines.append(k + "=" + json.dumps(v, separators=(",", ":"), ensure_ascii=False))
        else:
            lines.append(f"{k}={_render(raw[k])}")
    return "\n".join(lines)


def test_documents_to_text(spark, medium_dir):
    docs = _table(medium_dir, "collection_docs")
    exp = sorted(t for t in (py_doc_text(b) for b in docs["body"]) if t is not None)
    got = sorted(r.text for r in sources.documents_to_text(spark, medium_dir).collect())
    assert got == exp


def py_current(folder):
    docs = _table(folder, "collection_docs")
    cur = {}
    versions = {}
    for r in docs.itertuples():
        versions[r.doc_key] = versions.get(r.doc_key, 0) + 1
        if r.doc_key not in cur or r.exported_at > cur[r.doc_key].exported_at:
            cur[r.doc_key] = r
    return cur, versions


def test_merge_collection_export(spark, medium_dir):
    cur, versions = py_current(medium_dir)
    got = {r.doc_key: (r.body, r.versions) for r in
           sources.merge_collection_export(spark, medium_dir).collect()}
    assert got == {k: (v.body, versions[k]) for k, v in cur.items()}


def py_corpus(folder):
    rows = []
    for path, (_, text) in py_pdf_texts(folder).items():
        rows.append(("pdf", path, 0, text))
    for path, lines in py_csv_lines(folder).items():
        rows.extend(("csv", path, i + 1, line) for i, line in enumerate(lines))
    cur, _ = py_current(folder)
    by_coll = {}
    for r in sorted(cur.values(), key=lambda r: (r.exported_at, r.doc_key)):
        by_coll.setdefault(r.collection, []).append(r)
    for coll, docs in by_coll.items():
        for pos, r in enumerate(docs, start=1):
            text = py_doc_text(r.body)
            if text is not None:
                rows.append(("mongo", coll, pos, text))
    return rows


def test_load_corpus_keys(spark, medium_dir):
    got = sorted((r.source_kind, r.source_id, r.doc_no)
                 for r in sources.load_corpus(spark, medium_dir).collect())
    assert got == sorted(r[:3] for r in py_corpus(medium_dir))


def _clean(text):
    return [s.strip() for s in text.split("\n") if s.strip()]


def py_chunk_source(folder):
    by_src = {}
    for kind, sid, doc_no, text in sorted(py_corpus(folder), key=lambda r: (r[0], r[1], r[2])):
        by_src.setdefault((kind, sid), []).append((doc_no, text))
    out = []
    for (kind, sid), docs in by_src.items():
        lines = []
        for i, (doc_no, text) in enumerate(docs):
            if kind == "mongo" and i > 0:
                lines.append((doc_no, "---"))
            lines.extend((doc_no, ln) for ln in _clean(text))
        for c in range(0, len(lines), 10):
            part = lines[c:c + 10]
            out.append((kind, sid, c // 10, part[0][0], len(part), "\n".join(x[1] for x in part)))
    return out


def test_chunk_source(spark, medium_dir):
    got = sorted(tuple(r) for r in sources.chunk_source(spark, medium_dir).collect())
    assert got == sorted(py_chunk_source(medium_dir))


def test_chunk_documents(spark, medium_dir):
    exp = []
    for kind, sid, doc_no, text in py_corpus(medium_dir):
        lines = _clean(text)
        for c in range(0, len(lines), 10):
            part = lines[c:c + 10]
            exp.append((kind, sid, doc_no, c // 10, len(part), "\n".join(part)))
    got = sorted(tuple(r) for r in sources.chunk_documents(spark, medium_dir).collect())
    assert got == sorted(exp)


def test_cap_characters(spark, medium_dir):
    by_src = {}
    for kind, sid, doc_no, text in sorted(py_corpus(medium_dir), key=lambda r: (r[0], r[1], r[2])):
        by_src.setdefault((kind, sid), []).append(text)
    for max_chars in (500_000, 1_000):
        got = {(r.source_kind, r.source_id): (r.total_chars, r.truncated, r.kept_text)
               for r in sources.cap_characters(spark, medium_dir, max_chars).collect()}
        exp = {}
        for (kind, sid), texts in by_src.items():
            joined = ("\n\n---\n\n" if kind == "mongo" else "\n").join(texts)
            exp[(kind, sid)] = (len(joined), len(joined) > max_chars, joined[:max_chars])
        assert got == exp


def test_source_fingerprints(spark, medium_dir):
    by_src = {}
    for kind, sid, doc_no, text in sorted(py_corpus(medium_dir), key=lambda r: (r[0], r[1], r[2])):
        by_src.setdefault((kind, sid), []).append(text)
    exp = {k: (len(v), sum(len(t) for t in v),
               hashlib.sha256("".join(t + "\n" for t in v).encode()).hexdigest())
           for k, v in by_src.items()}
    got = {(r.source_kind, r.source_id): (r.docs, r.chars, r.fingerprint)
           for r in sources.source_fingerprints(spark, medium_dir).collect()}
    assert got == exp


def test_cap_rows(spark, medium_dir):
    docs = _table(medium_dir, "collection_docs")
    for n in (5000, 7):
        got = sorted(tuple(r)[:3] for r in sources.cap_rows(spark, medium_dir, n).collect())
        exp = []
        for coll, grp in docs.groupby("collection"):
            grp = grp.sort_values(["exported_at", "doc_key", "body"]).head(n)
            exp.extend((coll, i + 1, k) for i, k in enumerate(grp["doc_key"]))
        assert got == sorted(exp)


def test_validate_corpus(spark, medium_dir):
    got = sources.validate_corpus(spark, medium_dir).collect()
    bad = {(r.source_kind, r.reason) for r in got if not r.ok}
    assert ("mongo", "invalid_json") in bad
    pages = _table(medium_dir, "pdf_pages")
    assert len([r for r in got if r.source_kind == "pdf"]) == pages["file_path"].nunique()


@pytest.mark.parametrize("text,lines", [
    ("a\r\n  b \t\n\n c ", ["a", "b", "c"]),
    ("", []),
    (" \n\t", []),
])
def test_clean_line_edges(spark, text, lines):
    from qalens.operators.chunking import clean_lines
    df = spark.createDataFrame([("pdf", "f", 0, text)], "source_kind string, source_id string, "
                               "doc_no long, text string")
    assert [r.line for r in clean_lines(df).orderBy("line_no").collect()] == lines


@pytest.mark.parametrize("name", ["scan_pdf_pages", "assemble_pdf_text", "merge_collection_export",
                                  "cap_rows"])
def test_matches_sql(spark, medium_dir, name):
    from tests.oracle import assert_same

    assert_same(getattr(sources, name)(spark, medium_dir), medium_dir,
                getattr(sources, name.upper() + "_SQL"))


def test_odd_csv_fields(spark):
    """Made-up sheet: empty first field, inch mark, very long and doubled quotes, a newline inside quotes."""
    long = "x," * 50_000
    lines = ["a,b,c", ",1,2", f'"{long}",3,4', '5" pipe,"say ""hi""",6', '"two', 'lines",7,', '"",8,9']
    rows = spark.createDataFrame([("s", i, x) for i, x in enumerate(lines, 1)],
                                 "file_path string, line_no bigint, line string")
    records, errors = csv_sheets.parse_sheets(rows)
    found = [r["values"] for r in records.orderBy("record_no").collect()]
    assert found == [[None, "1", "2"], [long, "3", "4"], ['5" pipe', 'say "hi"', "6"], ["two\nlines", "7", None],
                     ["", "8", "9"]]
    assert errors.count() == 0


def test_json_is_read_strictly():
    fields = collection.parse_fields('{"b": 1.50, "a": {"y": [1e3, null], "x": "é"}, "t": true, "n": null}')
    assert [(f["field_no"], f["key"], f["raw"], f["kind"]) for f in fields] == [
        (1, "b", "1.50", "NUMBER"), (2, "a", '{"y":[1e3,null],"x":"é"}', "OBJECT"), (3, "t", "true", "BOOLEAN"),
        (4, "n", "null", "VOID")]
    for body in ("{'a':1}", '{"a":1} xyz', '{"a":NaN}', '{"a":', "[1]", "", None):
        assert collection.parse_fields(body) is None
