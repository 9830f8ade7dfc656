"""Line parsing against brute-force Python parsing of the same made-up lines."""

import csv
import re
from tablelearn.sources import lines as LN
from tablelearn.sources.files import WEATHER_SCHEMA

# Weather file lines made up for the tests, with the dirt the parser must handle.
WEATHER_LINES = [
    ("a.csv", 1, "Temperature,Outlook,Humidity,Windy,Play"),
    ("a.csv", 2, "hot,sunny,high,false,no"),
    ("a.csv", 3, "mild,\"rain, light\",normal,true,yes"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "# manual entry"),
    ("a.csv", 6, "cool,overcast"),
    ("a.csv", 7, "cool,overcast,high,true,yes,extra,more"),
    ("a.csv", 8, " Sunny ,RAIN,,true ,YES\r"),
    ("a.csv", 9, "hot,\"sunny\",high,false,no"),
    ("b.csv", 1, "hot,sunny,high,false,no"),  # data in the first line is skipped too
    ("b.csv", 2, "mild,sunny,high,false,yes\r"),
    ("b.csv", 3, "\r"),
    ("c.csv", 1, "Outlook,Temperature,Humidity,Windy,Play\r"),
    ("c.csv", 2, "sunny,hot,high,false,no"),
]


def brute_csv(lines):
    out = []
    for f, n, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        fields = (fields + [None] * 5)[:5]
        out.append((f, n, *[None if v == "" else v for v in fields]))
    return sorted(out)


def test_csv_rows_match_python_csv(spark):
    df = spark.createDataFrame(WEATHER_LINES, "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in LN.csv_rows(df, WEATHER_SCHEMA).collect())
    assert got == brute_csv(WEATHER_LINES)


# KPI file lines made up for the tests, including malformed ones.
KPI_LINES = [
    ("k.tsv", 1, "ad_id\tkpi_class\tkpi_value"),
    ("k.tsv", 2, "81091\t1\t100"),
    ("k.tsv", 3, "61959   1\t100"),
    ("k.tsv", 4, "83875\t2"),
    ("k.tsv", 5, ""),
    ("k.tsv", 6, "74438\t1\t100\t6"),
    ("k.tsv", 7, "87658\tn/a\t100"),
    ("k.tsv", 8, " 81091\t1\t100 "),
    ("k.tsv", 9, "+5\t-3\t99999999999"),
    ("k.tsv", 10, "81091\t\t100"),
    ("k.tsv", 11, "99999999999999999999\t1\t1"),
    ("k.tsv", 12, "81091\t1\t100"),
]

RANGES = {"bigint": 2**63, "int": 2**31}


def brute_tsv(lines, types):
    out = []
    for f, n, line in lines:
        if line == "":
            continue
        fields = (line.split("\t") + [None] * 3)[:3]
        vals = []
        for v, t in zip(fields, types):
            if t is None:
                vals.append(None if v in (None, "") else v)
            elif v is not None and re.fullmatch(r"[+-]?[0-9]+", v) and -RANGES[t] <= int(v) < RANGES[t]:
                vals.append(int(v))
            else:
                vals.append(None)
        out.append((f, n, *vals))
    return sorted(out, key=str)


def test_file_readers_round_trip(spark, tmp_path):
    # Spark's own CSV reader on real files: header skipped, columns bound by position.
    p = tmp_path / "w.csv"
    p.write_text("Outlook,Temperature,Humidity,Windy,Play\nhot,sunny,high,false,no\nmild,rain\n")
    from tablelearn.sources.files import read_csv, read_delimited

    rows = [tuple(r) for r in read_csv(spark, str(p), WEATHER_SCHEMA).collect()]
    assert rows == [("hot", "sunny", "high", "false", "no"), ("mild", "rain", None, None, None)]
    t = tmp_path / "k.tsv"
    t.write_text("1\t2\t3\nx\t5\n")
    typed = [tuple(r) for r in read_delimited(spark, str(t), "_c0 BIGINT, _c1 INT, _c2 INT", sep="\t").collect()]
    assert typed == [(1, 2, 3), (None, 5, None)]
    untyped = read_delimited(spark, str(t), sep="\t")
    assert untyped.columns == ["_c0", "_c1", "_c2"]
