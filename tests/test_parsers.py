"""Strict parsers and tag normalization against plain-Python definitions,
over generated strings (digits, signs, blanks, carriage returns, odd dates)."""

import datetime as dt
import random
import re

from tidemark.functions import lenient_int64, normalize_tag, strict_int32, strict_time

WS = "\t\n\x0b\x0c\r \x85\xa0        　"


def _ints(rnd, n):
    out = []
    for _ in range(n):
        k = rnd.random()
        if k < 0.4:
            s = str(rnd.randint(-2**33, 2**33))
        elif k < 0.6:
            s = rnd.choice(["+", "-", ""]) + "0" * rnd.randint(0, 3) + str(rnd.randint(0, 2**31))
        else:
            s = "".join(rnd.choice("0123456789+- .a\r٣") for _ in range(rnd.randint(0, 12)))
        out.append(s)
    return out + ["2147483647", "-2147483648", "2147483648", "9223372036854775807",
                  "9223372036854775808", " 5", "5 ", "5\r", "", "+", "-0", "٣"]


def _py_int(s, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**(bits - 1) <= v < 2**(bits - 1) else None


def _times(rnd, n):
    out = []
    for _ in range(n):
        y, mo, d = rnd.randint(1, 9999), rnd.randint(0, 14), rnd.randint(0, 32)
        h, mi, se = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        s = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}"
        k = rnd.random()
        if k < 0.3:
            s += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 8)))
        elif k < 0.4:
            s = s.replace("-", "/")
        elif k < 0.5:
            s += rnd.choice(["Z", "\r", " ", "+08:00"])
        out.append(s)
    return out + ["2015", "2015-03-01", "2016-02-29 00:00:00", "2015-02-29 00:00:00"]


def _py_time(s):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
                     r"(?:\.([0-9]{1,6}))?", s)
    if not m:
        return None
    try:
        frac = (m.group(7) or "").ljust(6, "0")
        return dt.datetime(*[int(x) for x in m.groups()[:6]], int(frac or 0))
    except ValueError:
        return None


def test_integer_and_time_parsers(spark):
    rnd = random.Random(11)
    ints = _ints(rnd, 3000)
    df = spark.createDataFrame([(s,) for s in ints], "s string")
    got = df.select("s", strict_int32("s").alias("a"), lenient_int64("s").alias("b")).collect()
    for r in got:
        assert r.a == _py_int(r.s, 32), repr(r.s)
        assert r.b == _py_int(r.s, 64), repr(r.s)
    times = _times(rnd, 3000)
    df = spark.createDataFrame([(s,) for s in times], "s string")
    for r in df.select("s", strict_time("s").alias("t")).collect():
        assert r.t == _py_time(r.s), repr(r.s)


def _py_normalize(s):
    core = s.strip(WS)
    return re.sub(f"[{re.escape(WS)}]+", " ", core).lower()


def test_normalize_tag(spark):
    rnd = random.Random(5)
    alphabet = "abcJAVAÄÖ数据库 " + WS
    names = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    names += ["  Java  ", "JAVA", "　云计算　", "big   data", "İ"]
    df = spark.createDataFrame([(s,) for s in names], "s string")
    for r in df.select("s", normalize_tag("s").alias("n")).collect():
        assert r.n == _py_normalize(r.s), repr(r.s)
