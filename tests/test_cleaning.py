"""Cleaning semantics, audit counts and CSV sources and sinks."""

from __future__ import annotations

import csv
import datetime
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning as ops
from tarmac.operators.analysis import correlation_matrix
from tarmac.plans import analysis, cleaning
from tarmac.schema import RAW_FLIGHT_COLUMNS, deny_list
from tarmac.sources.csv_files import lines_to_files, read_csv, write_csv


def _raw_rows(spark, tiny, n=3):
    """A few real raw rows; the tests below alter copies of them on purpose."""
    return spark.read.parquet(f"{tiny}/flight_records.parquet").where("Cancelled = 0 AND Diverted = 0").limit(n)


@pytest.mark.parametrize("rows", [0, 1])
def test_correlations_of_too_few_rows_are_null(spark, tiny, rows):
    clean = ops.clean_flights(cleaning.raw_records(spark, tiny)).limit(rows)
    matrix = correlation_matrix(clean).collect()
    assert len(matrix) == 400
    assert all(r.pearson == (1.0 if r.col_a == r.col_b else None) for r in matrix)


def test_jobs_take_an_empty_table(spark, tiny, tmp_path):
    cleaning.raw_records(spark, tiny).limit(0).write.parquet(str(tmp_path / "flight_records.parquet"))
    assert len(analysis.numeric_correlations(spark, str(tmp_path)).collect()) == 400
    assert analysis.analyse_flights(spark, str(tmp_path)).collect() == []


def test_identical_rows_collapse_and_near_copies_survive(spark, tiny):
    base = _raw_rows(spark, tiny, 1)
    # Made up for the test: a copy dated one day later under a new id.
    shifted = base.withColumn("FlightDate", F.date_add("FlightDate", 1)).withColumn("flight_id", F.col("flight_id") + 1)
    raw = base.unionByName(base).unionByName(shifted)
    clean = ops.clean_flights(raw, key=None)
    # Rows differing only in a dropped column both survive as distinct clean rows.
    assert clean.count() == 2


def test_nulls_in_dropped_or_overwritten_columns_keep_the_row(spark, tiny):
    raw = _raw_rows(spark, tiny, 1).withColumn("Tail_Number", F.lit(None).cast("string")) \
        .withColumn("ArrDelay", F.lit(None).cast("double"))
    assert ops.clean_flights(raw).count() == 1


def test_null_clock_or_nan_distance_removes_the_row(spark, tiny):
    base = _raw_rows(spark, tiny, 1)
    # Deliberately broken copies: a missing arrival clock and a NaN distance.
    null_arr = base.withColumn("ArrTime", F.lit(None).cast("int"))
    nan_dist = base.withColumn("Distance", F.lit(float("nan")))
    assert ops.clean_flights(null_arr).count() == 0
    assert ops.clean_flights(nan_dist).count() == 0


def test_empty_strings_count_as_present(spark, tiny):
    raw = _raw_rows(spark, tiny, 1).withColumn("Operated_or_Branded_Code_Share_Partners", F.lit(""))
    assert ops.clean_flights(raw).count() == 1


def test_deny_list_leaves_the_documented_columns():
    kept = [c for c in RAW_FLIGHT_COLUMNS if c not in deny_list()]
    assert len(deny_list()) == 93 and len(kept) == 29
    assert "Div5TotalGTime" not in kept
    assert "Div5TotalGTime" in [c for c in RAW_FLIGHT_COLUMNS if c not in deny_list(literal=True)]


def test_deduplicate_is_idempotent(spark, odd):
    raw = cleaning.raw_records(spark, odd)
    once = ops.deduplicate(raw, "flight_id")
    assert ops.deduplicate(once, "flight_id").count() == once.count() == raw.select("flight_id").distinct().count()
    assert ops.deduplicate(raw).count() == once.count()


def test_job_counts_match_the_audit(spark, odd, tmp_path):
    prepared = cleaning.run_prepare(spark, cleaning.raw_records(spark, odd), str(tmp_path / "run"))
    audit = cleaning.row_count_audit(spark, odd).first()
    assert (prepared.raw_rows, prepared.distinct_rows, prepared.clean_rows) == tuple(audit)
    assert prepared.clean.count() == audit.clean_rows
    sample = read_csv(spark, prepared.sample_csv)
    assert sample.count() == min(1000, audit.clean_rows)
    assert sample.select("flight_id").distinct().count() == sample.count()


def test_csv_roundtrip_keeps_spaces_and_empty_strings(spark, tmp_path):
    df = spark.createDataFrame([(1, " A1", "", "x, y"), (2, "B2 ", "z", "é")], "id int, a string, b string, c string")
    target = str(tmp_path / "out")
    write_csv(df, target, single_file=True)
    with pytest.raises(Exception):
        write_csv(df, target, single_file=True)
    write_csv(df, target, single_file=True, mode="overwrite")  # replaces, not appends
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(target, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,a,b,c"
    back = sorted(tuple(r) for r in read_csv(spark, target, keep_empty_strings=True).collect())
    assert back == [(1, " A1", "", "x, y"), (2, "B2 ", "z", "é")]


def _python_csv(lines_rows):
    """Plain-Python reading of the export files: header, quotes, blanks, short and long lines."""
    files = {}
    for r in lines_rows:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    out, header = [], None
    for name in sorted(files):
        lines = [text for _, text in sorted(files[name])]
        header = next(csv.reader([lines[0].rstrip("\r")]))
        for text in lines[1:]:
            text = text.rstrip("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            fields = (fields + [None] * len(header))[:len(header)]
            out.append(tuple(None if f in ("", None) else f for f in fields))
    return header, out


def test_csv_scan_matches_plain_python(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/export_lines.parquet")
    header, expected = _python_csv(lines.collect())
    folder = lines_to_files(lines, str(tmp_path / "files"))
    as_text = read_csv(spark, folder, infer_types=False)
    assert as_text.columns == [h if h else f"_c{i}" for i, h in enumerate(header)]
    assert sorted(as_text.collect(), key=str) == sorted(expected, key=str)
    typed = read_csv(spark, folder, infer_types=True)
    kinds = dict(typed.dtypes)
    assert kinds["CRSDepTime"] == "int" and kinds["DepDelay"] == "double" and kinds["FlightDate"] == "date"
    assert typed.where(F.col("_c33").isNotNull()).count() == 0


def test_large_files_are_split_into_headed_chunks(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/export_lines.parquet")
    whole = read_csv(spark, lines_to_files(lines, str(tmp_path / "whole")), infer_types=False)
    # Chunks of 7 lines, headers joined without broadcast: the rows read back are the same.
    split = read_csv(spark, lines_to_files(lines, str(tmp_path / "split"), chunk_lines=7),
                     infer_types=False)
    assert sorted(whole.collect(), key=str) == sorted(split.collect(), key=str)
    files = [f for _, _, names in os.walk(str(tmp_path / "split")) for f in names if f.endswith(".txt")]
    assert len(files) > lines.select("file_name").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_csv_values_match_plain_python(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/export_lines.parquet")
    header, rows = _python_csv(lines.collect())
    columns = [_typed([row[i] for row in rows]) for i in range(len(header))]
    typed = cleaning.csv_scan_inferred(spark, f"{data_root}/{folder}")
    kinds = {"int": int, "double": float, "date": datetime.date, "string": str}
    for (_, kind), (expected, _) in zip(typed.dtypes, columns):
        assert expected is None or kinds[kind] is expected
    assert Counter(map(tuple, typed.collect())) == Counter(zip(*(c for _, c in columns)))


def _typed(texts):
    """The narrowest type that takes every text of a column, and the values read as it."""
    known = [t for t in texts if t is not None]
    if not known:
        return None, texts
    if all(re.fullmatch(r"[+-]?\d+", t) and -2**31 <= int(t) < 2**31 for t in known):
        kind, read = int, int
    elif all(re.fullmatch(r"[+-]?\d*\.?\d+", t) for t in known):
        kind, read = float, float
    elif all(re.fullmatch(r"\d{4}-\d\d-\d\d", t) for t in known):
        kind, read = datetime.date, datetime.date.fromisoformat
    else:
        kind, read = str, str
    return kind, [None if t is None else read(t) for t in texts]


def test_clean_from_csv_drops_truncated_lines(spark, small):
    clean = cleaning.prepare_flights_from_csv(spark, small)
    assert "_c33" not in clean.columns
    assert clean.count() == clean.na.drop().count()
    assert clean.count() == clean.distinct().count()


_INT_COLUMNS = {"Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "Flight_Number_Operating_Airline",
                "CRSDepTime", "DepTime", "WheelsOff", "WheelsOn", "CRSArrTime", "ArrTime", "DistanceGroup"}
_DOUBLE_COLUMNS = {"DepDelay", "TaxiOut", "TaxiIn", "ArrDelay", "Cancelled", "Diverted", "CRSElapsedTime",
                   "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay", "WeatherDelay"}


def _clean_in_python(header, rows):
    """The cleaning rules applied to parsed CSV rows, one row at a time."""
    typed = set()
    for row in rows:
        values = []
        for name, text in zip(header, row):
            if text is None:
                values.append(None)
            elif name in _INT_COLUMNS:
                values.append(int(text))
            elif name in _DOUBLE_COLUMNS:
                values.append(float(text))
            else:
                values.append(text)
        typed.add(tuple(values))
    kept = [i for i, name in enumerate(header) if name and name not in deny_list()]
    out = Counter()
    for values in typed:
        rec = {header[i]: values[i] for i in kept}
        for c in ("DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"):
            v = rec[c]
            rec[c] = None if v is None else (v // 100) * 60 + (v % 100 if v >= 0 else -((-v) % 100))
        rec["DepDelay"] = None if None in (rec["DepTime"], rec["CRSDepTime"]) else rec["DepTime"] - rec["CRSDepTime"]
        rec["ArrDelay"] = None if None in (rec["ArrTime"], rec["CRSArrTime"]) else rec["ArrTime"] - rec["CRSArrTime"]
        if any(v is None or (isinstance(v, float) and v != v) for v in rec.values()):
            continue
        out[tuple(rec.values())] += 1
    return out


def test_clean_from_csv_matches_plain_python(spark, small):
    lines = spark.read.parquet(f"{small}/export_lines.parquet")
    header, rows = _python_csv(lines.collect())
    expected = _clean_in_python(header, rows)
    got = cleaning.prepare_flights_from_csv(spark, small).collect()
    assert Counter(map(tuple, got)) == expected


def test_sample_rows_are_clean_rows(spark, tiny):
    sample = cleaning.flight_sample(spark, tiny)
    clean = cleaning.clean_records(spark, tiny)
    n = clean.count()
    assert sample.count() == min(1000, n)
    assert sample.select("flight_id").distinct().count() == sample.count()
    assert sample.exceptAll(clean).count() == 0


def test_random_split_covers_every_row_once(spark, small):
    from tarmac.plans import analysis
    split = analysis.seeded_random_split(spark, small)
    n = cleaning.clean_records(spark, small, columns=[]).count()
    assert split.count() == n == split.select("flight_id").distinct().count()
    share = split.where("is_train").count() / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5


def test_unkeyed_audit_compares_every_column(spark, tiny):
    # Made up for the test: two exact copies, one near copy and one incomplete row.
    base = _raw_rows(spark, tiny, 1).drop("flight_id")
    near = base.withColumn("Tail_Number", F.lit("T-other"))
    broken = base.withColumn("DepTime", F.lit(None).cast("int"))
    raw = base.unionByName(base).unionByName(near).unionByName(broken)
    row = ops.row_count_audit(raw, key=None).first()
    assert (row.raw_rows, row.distinct_rows, row.clean_rows) == (4, 3, 2)
    # The near copy differs only in a dropped column: both survive and become equal rows.
    clean = ops.clean_flights(raw, key=None)
    assert clean.count() == 2 and clean.distinct().count() == 1


def shuffles_first(df, capsys) -> bool:
    """True if no step between the table and the first shuffle gathers rows in memory."""
    df.explain()
    before = capsys.readouterr().out.rpartition("Exchange")[2]
    return "Scan" in before and "Aggregate" not in before


def test_whole_rows_are_compared_after_the_shuffle(spark, tiny, capsys):
    assert shuffles_first(cleaning.distinct_records(spark, tiny), capsys)
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, "b"), (None, "c")], "flight_id bigint, x string")
    assert sorted(map(str, ops.deduplicate(rows, "flight_id").collect())) == sorted(map(str, rows.distinct().collect()))


def test_json_encoding_compares_rows_after_the_shuffle(spark, tiny, capsys):
    assert shuffles_first(cleaning.raw_json(spark, tiny), capsys)


def test_the_single_csv_file_is_written_from_compact_rows(spark, small, monkeypatch):
    written = []
    monkeypatch.setattr(cleaning, "write_csv", lambda df, path, **how: written.append((df, path)) or write_csv(df, path, **how))
    found = cleaning.csv_sink_single(spark, small)
    (rows, folder), = written
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 1
    assert found.count() == cleaning.clean_records(spark, small, columns=["ArrDelay"]).count()
    read = sum(os.path.getsize(file.removeprefix("file://")) for file in rows.inputFiles())
    assert read < 60 * found.count()
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
