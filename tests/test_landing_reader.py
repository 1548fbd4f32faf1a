import os

from tidemark.sources.raw_files import read_landing_files


def test_reader_offsets_match_file_bytes(spark, scratch):
    # Made-up landing files: CRLF endings, an empty line, non-ASCII text, a
    # last line without newline, and a file large enough to span splits.
    folder = os.path.join(scratch, "landing-files")
    os.makedirs(folder)
    contents = {
        "userBehavior_0.txt": "U1\x011\x01A1\x012015-01-01 00:00:00\r\n\n我\x012\r\nlast",
        "userEdu_0.txt": "".join(f"U{i}\x01{i % 9}\x01学校 {i}\x01CS\n" for i in range(40000)),
    }
    for name, text in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024))
    try:
        rows = read_landing_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = set()
    for name, text in contents.items():
        data = text.encode()
        start = 0
        path = name
        for piece in data.split(b"\n"):
            if start < len(data):
                want.add((path, start, piece.decode()))
            start += len(piece) + 1
    got = {(os.path.basename(r.file_path), r.byte_offset, r.line) for r in rows}
    assert len(rows) == len(got)
    assert got == want


def test_round_trip_of_landing_table(spark, scratch):
    from pyspark.sql import functions as F

    from tests.conftest import _data_root, table_dirs
    from tidemark.catalog import read_table
    tables_dir = table_dirs(_data_root())[-1]
    raw = read_table(spark, tables_dir, "raw_lines")
    folder = os.path.join(scratch, "landing-round-trip")
    by_file = {}
    for r in raw.orderBy("file_path", "byte_offset").collect():
        by_file.setdefault(r.file_path, []).append(r.line)
    for path, lines in by_file.items():
        target = os.path.join(folder, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write("".join(line + "\n" for line in lines).encode())
    back = read_landing_files(spark, [os.path.join(folder, p.lstrip("/")) for p in by_file])
    prefix = "file:" + folder
    got = {(r.file_path[len(prefix):], r.byte_offset, r.line)
           for r in back.withColumn("file_path", F.regexp_replace("file_path", "^file:/+", "file:/"))
                        .collect()}
    want = {(r.file_path, r.byte_offset, r.line) for r in raw.collect()}
    assert got == want


def test_load_from_files_equals_load_from_lines_table(spark, scratch):
    from pyspark.sql import functions as F

    from tests.conftest import _data_root, table_dirs
    from tests.sqlcheck import rows_of
    from tidemark.catalog import read_table
    from tidemark.plans import ingest
    tables_dir = table_dirs(_data_root())[1]
    raw = read_table(spark, tables_dir, "raw_lines")
    folder = os.path.join(scratch, "landing-load")
    by_file = {}
    for r in raw.orderBy("file_path", "byte_offset").collect():
        by_file.setdefault(r.file_path, []).append(r.line)
    for path, lines in by_file.items():
        target = os.path.join(folder, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write("".join(line + "\n" for line in lines).encode())
    files = read_landing_files(spark, [os.path.join(folder, p.lstrip("/")) for p in by_file])
    files = files.withColumn("file_path", F.regexp_replace("file_path", "^file:/+", "/"))
    files = files.withColumn("file_path", F.substring("file_path", len(folder) + 1, 1 << 20))
    from_files = ingest.load_raw_files(spark, files, os.path.join(scratch, "load-files"))
    from_table = ingest.load_raw_files(spark, raw, os.path.join(scratch, "load-table"))
    assert rows_of(from_files) == rows_of(from_table)
