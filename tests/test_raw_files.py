import os
import random

import pytest

from tests.conftest import _data_root
from tidemark.catalog import read_table
from tidemark.sources import raw_files as RF


def _brute_force(rows):
    """(file, offset) -> (seq, batch_key) computed line by line."""
    by_file = {}
    for f, off, line in rows:
        by_file.setdefault(f, []).append((off, line))
    out = {}
    for f, lines in by_file.items():
        lines.sort()
        tag = None
        for e in RF.ENTITIES:
            if e.file_token in f:
                tag = e.tag
                break
        prev, ends = "", []
        times = []
        for _, line in lines:
            parts = line.split("\x01")
            times.append(parts[3] if len(parts) > 3 else "")
        changed = []
        for t in times:
            changed.append(t != prev)
            prev = t
        n = len(lines)
        keys = [None] * n
        nxt = n
        for i in range(n - 1, -1, -1):
            if changed[i]:
                nxt = i + 1
            keys[i] = nxt
        for i, (off, _) in enumerate(lines):
            bk = keys[i] if tag == 2 else i + 1
            out[(f, off)] = (i + 1, bk if tag is not None else None)
    return out


def _made_up_lines():
    # Made-up landing lines for the test: runs of equal times, a file whose
    # name names no entity, and a one-line file.
    rnd = random.Random(7)
    rows = []
    for name in ("/in/userBehavior_a.txt", "/in/userBehavior_b.txt", "/in/userEdu_1.txt",
                 "/in/other.txt", "/in/userBehavior_one.txt"):
        off = 0
        n = 1 if "one" in name else rnd.randint(30, 80)
        for i in range(n):
            t = f"2015-01-0{rnd.randint(1, 3)} 00:00:00"
            line = "\x01".join(["U1", "1", "A1", t]) if rnd.random() > 0.1 else "short"
            rows.append((name, off, line))
            off += len(line.encode()) + rnd.randint(1, 3)
    return rows


@pytest.mark.parametrize("range_bytes", [16, 97, 1 << 26])
def test_sequence_and_batches_match_brute_force(spark, range_bytes):
    rows = _made_up_lines()
    raw = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    want = _brute_force(rows)
    seqs = {(r.file_path, r.byte_offset): r.seq
            for r in RF.sequence_numbers(raw, range_bytes).collect()}
    assert seqs == {k: v[0] for k, v in want.items()}
    keys = {(r.file_path, r.byte_offset): (r.seq, r.batch_key)
            for r in RF.change_batches(raw, range_bytes).collect()}
    assert keys == {k: v for k, v in want.items() if v[1] is not None}


def test_batch_example(spark):
    times = ["A", "A", "A", "B", "B", "C", "C"]
    rows = [("/x/userBehavior.txt", i * 10, "\x01".join(["u", "1", "a", t]))
            for i, t in enumerate(times)]
    raw = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    got = [r.batch_key for r in RF.change_batches(raw, 25).orderBy("seq").collect()]
    assert got == [1, 4, 4, 4, 6, 6, 7]


def test_on_landing_table(spark):
    tables_dir = os.path.join(_data_root(), "sf0.01")
    raw = read_table(spark, tables_dir, "raw_lines")
    rows = [(r.file_path, r.byte_offset, r.line) for r in raw.collect()]
    want = _brute_force(rows)
    keys = {(r.file_path, r.byte_offset): (r.seq, r.batch_key)
            for r in RF.change_batches(raw, 4096).collect()}
    assert keys == {k: v for k, v in want.items() if v[1] is not None}
    scanned = RF.scan_delimited(raw).collect()
    by_key = {(f, o): line for f, o, line in rows}
    for r in scanned:
        assert "\x01".join(r.fields) == by_key[(r.file_path, r.byte_offset)]
        assert r.n_fields == len(r.fields)
