"""Archive jobs against straightforward single-process versions of the same
rules, run on the archive tables."""

import hashlib
import re
import zlib
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from weft.plans import archives
from weft.sources import warc

VERSIONS = {b"WARC/0.18", b"WARC/1.0", b"WARC/1.1"}


def gunzip_all(data: bytes):
    out, pos, broken = [], 0, False
    while pos < len(data):
        if data[pos:pos + 2] != b"\x1f\x8b":
            broken = True
            break
        d = zlib.decompressobj(31)
        try:
            out.append(d.decompress(data[pos:]))
        except zlib.error:
            broken = True
            break
        if not d.eof:
            broken = True
            break
        pos = len(data) - len(d.unused_data)
    return b"".join(out), broken


def brute_records(path: str, data: bytes):
    if path.endswith(".gz"):
        data, broken = gunzip_all(data)
    else:
        broken = False
    lines_at = []
    i = 0
    while i < len(data):
        j = data.find(b"\n", i)
        j = len(data) if j < 0 else j + 1
        lines_at.append((i, data[i:j]))
        i = j
    recs, damaged = [], broken

    def body(line):
        return line[:-1].rstrip(b"\r") if line.endswith(b"\n") and line[:-1].endswith(b"\r") else line.rstrip(b"\n")

    pos = 0
    # Find the first version line at or after ``pos`` on a line boundary.
    def next_version(p):
        for off, line in lines_at:
            if off >= p and body(line) in VERSIONS:
                return off, line
        return None

    nv = next_version(0)
    while nv is not None:
        off, vline = nv
        p = off + len(vline)
        headers = {}
        ok = False
        while p < len(data):
            e = data.find(b"\n", p)
            if e < 0:
                break
            h = data[p:e + 1]
            p = e + 1
            hb = body(h)
            if hb == b"":
                ok = True
                break
            name, sep, value = hb.partition(b":")
            headers[name.strip(bytes(range(33))).decode("utf-8", "replace")] = (
                value.strip(bytes(range(33))).decode("utf-8", "replace") if sep else "")
        length = headers.get("Content-Length", "")
        if not ok or not length.isdigit() or p + int(length) > len(data):
            damaged = True
            break
        payload = data[p:p + int(length)]
        recs.append((path, len(recs), headers.get("WARC-Type"), headers.get("WARC-TREC-ID"),
                     int(length), hashlib.sha1(payload).hexdigest(),
                     headers.get("WARC-Target-URI"), headers.get("WARC-Date"), payload))
        nv = next_version(p + int(length))
    return recs, damaged


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_records_match_a_plain_parser(spark, tables):
    d = data_dir(tables)
    rows = pq.read_table(f"{d}/warc_files.parquet").to_pylist()
    want, want_damaged = [], set()
    for r in rows:
        recs, dmg = brute_records(r["path"], r["data"])
        want += [x[:6] for x in recs]
        if dmg:
            want_damaged.add(r["path"])
    got = warc.records(archives.parsed(spark, d)).select(
        "path", "record_no", "warc_type", "trec_id", "content_length", F.sha1("payload").alias("h")
    ).collect()
    assert sorted(tuple(g) for g in got) == sorted(want)
    inv = archives.archive_inventory(spark, d).collect()
    assert {r["path"] for r in inv if r["damaged"]} == want_damaged


def quoted(tag, name, start):
    """First value of ``name`` after ``start`` that ends at the quote it began with."""
    at = tag.lower().find(name + "=", start)
    while at >= 0:
        first = at + len(name) + 1
        if tag[first:first + 1] in ("'", '"') and (last := tag.find(tag[first], first + 1)) >= 0:
            return tag[first + 1:last]
        at = tag.lower().find(name + "=", at + 1)
    return None


def tag_links(tag):
    a = tag.lower().find("a")
    found = [quoted(tag, "href", a + 1)] if a >= 0 else []
    if re.match(r"i?frame\b", tag, re.I):
        found.append(quoted(tag, "src", 5))
    return [v for v in found if v is not None]


# URI-reference characters: RFC 3986 ones but brackets, percent escapes,
# non-ASCII except controls and spaces; one "#" at most.
_C = (r"(?:[A-Za-z0-9\-._~:/?@!$&'()*+,;=]|%[0-9A-Fa-f]{2}"
      r"|[^\x00-\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])")
ALLOWED = re.compile("^" + _C + "*(?:#" + _C + "*)?$")
ABSOLUTE = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def brute_links(uri, payload):
    if uri is None or not ABSOLUTE.match(uri) or not ALLOWED.match(uri):
        return set()
    lines = [l[:-1] if l.endswith("\r") else l for l in payload.split("\n")]
    if "" not in lines:
        return set()
    out = set()
    for line in lines[lines.index("") + 1:]:
        for tag in re.findall(r"<(.*?)>", line):
            for href in tag_links(tag):
                ref = href.split("?", 1)[0] if href.find("?") > 0 else href
                if ALLOWED.match(ref):
                    # The data has no link where urljoin and RFC 3986 differ.
                    out.add((uri, href, urljoin(uri, ref)))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_match_a_plain_extractor(spark, tables):
    d = data_dir(tables)
    resp = archives.responses(spark, d).select("uri", "payload").collect()
    want = set()
    for r in resp:
        want |= brute_links(r["uri"], r["payload"])
    got = {tuple(r) for r in archives.resolve_links(spark, d).collect()}
    assert got == want
    out = {(u, t) for u, _, t in want if t.startswith(("http://", "https://")) and t != u}
    assert {tuple(r) for r in archives.extract_outlinks(spark, d).collect()} == out


def brute_responses(tables_dir):
    out = []
    for r in pq.read_table(f"{tables_dir}/warc_files.parquet").to_pylist():
        for rec in brute_records(r["path"], r["data"])[0]:
            path, no, rtype, trec, _, _, uri, date, payload = rec
            if rtype == "response":
                out.append((path, no, trec, uri, date, payload.decode("utf-8", "replace")))
    return out


def doc_id(trec):
    i = trec.find("en")
    return re.sub(r"[^0-9]", "", trec[max(i, 0):])


def stamp(date):
    import datetime as dt

    m = re.fullmatch(r"\s*(\d{1,4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(Z|[+-]\d\d:?\d\d)\s*",
                     date or "")
    if not m:
        return None
    try:
        local = dt.datetime(*[int(x) for x in m.groups()[:6]])
    except ValueError:
        return None
    off = m.group(7).replace(":", "")
    secs = 0 if off == "Z" else (1 if off[0] == "+" else -1) * (int(off[1:3]) * 3600 + int(off[3:5]) * 60)
    return local - dt.timedelta(seconds=secs)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_response_jobs_match_plain_versions(spark, tables):
    d = data_dir(tables)
    resp = brute_responses(d)
    got = {(r["path"], r["record_no"]): r for r in archives.strip_http_headers(spark, d).collect()}
    for path, no, trec, uri, date, text in resp:
        at = text.find("Content-Length")
        lt = text.find("<", at) if at >= 0 else -1
        html = text if at < 0 else ("" if lt < 0 else text[lt:])
        assert got[(path, no)]["html"] == html
        assert got[(path, no)]["trec_id"] == trec
    keyed = [r for r in resp if r[2] is not None]
    ids = {(t, doc_id(t)) for _, _, t, _, _, _ in keyed}
    assert {tuple(r) for r in archives.derive_doc_ids(spark, d).collect()} == ids
    best = {}
    for path, no, trec, uri, _, _ in keyed:
        k = doc_id(trec)
        if k not in best or (path, no) > best[k][3:5]:
            best[k] = (k, trec, uri, path, no)
    assert {tuple(r) for r in archives.dedupe_responses(spark, d).collect()} == set(best.values())
    groups = {}
    for path, no, trec, uri, date, text in keyed:
        groups.setdefault(trec, []).append((path, text, stamp(date)))
    dups = {(t, len(g), len({p for p, _, _ in g}), len({x for _, x, _ in g}))
            for t, g in groups.items() if len(g) >= 2}
    assert {tuple(r) for r in archives.duplicate_trec_ids(spark, d).collect()} == dups
    recrawls = set()
    for t, g in groups.items():
        ts = [s for _, _, s in g if s is not None]
        if len(ts) >= 2:
            recrawls.add((t, len(ts), min(ts), max(ts), int((max(ts) - min(ts)).total_seconds())))
    assert {tuple(r) for r in archives.recrawl_intervals(spark, d).collect()} == recrawls


def test_loaded_archives_keep_one_row_per_document(spark):
    d = data_dir("sf0.01")
    loaded = archives.load_archives(spark, d)
    assert loaded.count() == loaded.select("doc_id").distinct().count()
    archived = {r["doc_id"] for r in archives.dedupe_responses(spark, d).collect()}
    stored = {r["doc_id"] for r in loaded.collect()}
    assert archived <= stored
