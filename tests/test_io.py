"""Round trips through the CSV, text and TSV readers and writers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.plans import explore, ingest
from listenlab.sources import sinks, text
from tests.conftest import as_multiset

# Made-up rows with the awkward values a delivery can hold.
ODD_ROWS = [
    ("u1", None, "a", "Name, with comma", "t1", 'say "hi"'),
    ("u2", "", "a", "  padded  ", "t2", "line\nbreak"),
    ("u3", "2005-01-06T22:51:18Z", None, "Ренет", "t3", "ツリ & é"),
    (None, "x", "b", "back\\slash", None, "\r"),
]


def test_csv_round_trip_keeps_nulls_empty_strings_and_text(spark):
    df = spark.createDataFrame(ODD_ROWS, schemas.PLAYS)
    path = os.path.join(tempfile.mkdtemp(), "out")
    sinks.write_csv(df, path, header=True)
    back = sinks.read_csv_exact(spark, path, schemas.PLAYS, header=True)
    assert as_multiset(back.collect()) == as_multiset(ODD_ROWS)


def test_export_sample_reads_back_exactly(spark, tables_dir):
    from listenlab.sources import tables

    plays = tables.read_listens(spark, tables_dir)
    path = os.path.join(tempfile.mkdtemp(), "sample")
    sample = explore.export_sample(plays, path)
    rows = sample.collect()
    n = plays.count()
    assert abs(len(rows) - 0.2 * n) <= 5 * (0.16 * n) ** 0.5
    assert plays.exceptAll(sample).count() == n - len(rows)
    again = text.read_plays_csv(spark, path)
    assert as_multiset(again.collect()) == as_multiset(rows)


def test_tsv_reader_ignores_quotes_and_keeps_six_columns(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "part.tsv"), "w", encoding="utf-8") as f:
        f.write('u1\t2005-01-06T22:51:18Z\t\t"Unclosed\tt1\tNamé, x\n')
        f.write("u2\t2005-01-07T00:00:00Z\ta\tb\tt2\tc\n")
    rows = [tuple(r) for r in text.read_plays_tsv(spark, folder).orderBy("user_id").collect()]
    assert rows[0] == ("u1", "2005-01-06T22:51:18Z", None, '"Unclosed', "t1", "Namé, x")
    assert rows[1][0] == "u2"


def test_line_parser_quarantines_wrong_field_counts(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a\tb\tc\td\te\tf\r"), ("f", 2, "a\tb\tc\td\te"), ("f", 3, ""),
         ("f", 4, 'a\t"b\t\td\te\tf'), ("f", 5, "a\tb\tc\td\te\tf\tg")], schemas.LISTEN_LINES)
    classified = ingest.classify_lines(lines)
    parsed = {r.line_no: tuple(r)[2:] for r in ingest.parsed_lines(classified).collect()}
    assert parsed == {1: ("a", "b", "c", "d", "e", "f"), 4: ("a", '"b', None, "d", "e", "f")}
    counts = {r.line_no: r.field_count for r in ingest.quarantined_lines(classified).collect()}
    assert counts == {2: 5, 3: 0, 5: 7}


def test_merge_adds_only_new_rows_and_is_rerunnable(spark):
    base = tempfile.mkdtemp()
    log_path = os.path.join(base, "log")
    # Made-up log rows and a delivered drop that repeats one of them.
    ingest.write_log_table(spark.createDataFrame(ODD_ROWS[:2], schemas.PLAYS), log_path)
    lines = spark.createDataFrame([
        ("d1", 1, "u1\t\ta\tName, with comma\tt1\tsay \"hi\""),
        ("d1", 2, "u9\t2005-02-01T00:00:00Z\ta\tA\tt9\tT9"),
        ("d2", 1, "u9\t2005-02-01T00:00:00Z\ta\tA\tt9\tT9"),
        ("d2", 2, "too\tfew"),
    ], schemas.LISTEN_LINES)
    first = ingest.merge_listen_drops(spark, lines, log_path, os.path.join(base, "run1"))
    assert [(r.source, r.line_no, r.user_id) for r in first.collect()] == [("d1", 2, "u9")]
    again = ingest.merge_listen_drops(spark, lines, log_path, os.path.join(base, "run2"))
    assert again.count() == 0
    log = ingest.read_log_table(spark, log_path).select(*schemas.PLAY_COLUMNS)
    assert log.count() == 3 and log.where("user_id = 'u9'").count() == 1


def test_reading_the_log_table_leaves_the_play_schema_alone(spark):
    before = schemas.PLAYS.simpleString()
    path = os.path.join(tempfile.mkdtemp(), "log")
    ingest.write_log_table(spark.createDataFrame(ODD_ROWS, schemas.PLAYS), path)
    assert len(ingest.read_log_table(spark, path).columns) == 7
    assert schemas.PLAYS.simpleString() == before


def test_typed_log_and_quarantine_partition_the_input(spark, tables_dir):
    from listenlab.sources import tables

    plays = tables.read_listens(spark, tables_dir)
    out = os.path.join(tempfile.mkdtemp(), "typed")
    typed = ingest.load_listens_job(spark, tables_dir, out)
    split = spark.read.parquet(out)
    quarantine = ingest.quarantined_listens(split)
    assert typed.count() + quarantine.count() == plays.count()
    reasons = {r.reason: r.n for r in quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(reasons) <= {"no user", "bad time"}
    assert reasons.get("no user", 0) == plays.where("user_id IS NULL").count()


def test_profile_tsv_reader_takes_columns_by_position(spark):
    folder = tempfile.mkdtemp()
    # A made-up export whose header names differ from the schema's.
    with open(os.path.join(folder, "profiles.tsv"), "w", encoding="utf-8") as f:
        f.write("#id\tsex\tyears\tland\tsince\n")
        f.write('user_1\t""\t\\N\t Veldormi \tMar 1, 2009\n')
        f.write("user_2\tm\t 33\tLumshabel, Federated States of\t\\N\n")
    rows = sorted(tuple(r) for r in text.read_profiles_tsv(spark, folder, null_value="\\N").collect())
    assert rows == [("user_1", "", None, " Veldormi ", "Mar 1, 2009"),
                    ("user_2", "m", " 33", "Lumshabel, Federated States of", None)]


def test_profile_export_round_trip_keeps_empty_apart_from_null(spark):
    # Made-up profile rows with an empty gender, a NULL age and padded country text.
    rows = [("user_1", "", None, " Veldormi ", "Mar 1, 2009"), ("user_2", None, "", "X", "")]
    path = os.path.join(tempfile.mkdtemp(), "export")
    (spark.createDataFrame(rows, schemas.PROFILES).write
     .csv(path, sep="\t", header=True, quote="", escape="", nullValue="\\N",
          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    back = sorted(tuple(r) for r in text.read_profiles_tsv(spark, path, null_value="\\N").collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_every_line_of_tab_separated_text_gives_a_row(spark, tmp_path):
    # Made-up lines: blank ones, short and long ones, and white space that stays.
    lines = ["\t\t\t\t\t", "", " \t\t\t\t\t", "u1\tt\ta\tn\ti\tx", "u2", " ", "u3\t1\t2\t3\t4\t5\t6", '"u4\t\\\t" \t \t,\tñ']
    (tmp_path / "part.tsv").write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    expected = [[field or None for field in (line.split("\t") + [""] * 6)[:6]] for line in lines]
    assert as_multiset(text.read_plays_tsv(spark, str(tmp_path)).collect()) == as_multiset(expected)


def test_blank_profiles_stay(spark, tmp_path):
    for part in ("a", "b"):
        (tmp_path / f"{part}.tsv").write_text("#id\tgender\tage\tcountry\tregistered\n\t\t\t\t\n\n" + part + "\tm\t\t \t\n", encoding="utf-8")
    nothing = (None,) * 5
    assert as_multiset(text.read_profiles_tsv(spark, str(tmp_path)).collect()) == as_multiset(
        [nothing] * 4 + [("a", "m", None, " ", None), ("b", "m", None, " ", None)])


def test_csv_files_stay_small_whatever_the_partition(spark):
    path = f"{tempfile.mkdtemp()}/csv"
    df = spark.createDataFrame(ODD_ROWS * 3, schemas.PLAYS).coalesce(1)
    sinks.write_csv(df, path, header=True, file_rows=5)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert as_multiset(sinks.read_csv_exact(spark, path, schemas.PLAYS, header=True).collect()) == as_multiset(ODD_ROWS * 3)


def test_rows_are_split_by_outcome_without_sorting_them(spark, monkeypatch):
    def refused(*_):
        raise AssertionError("a write by partition sorts all rows of a task")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", refused)
    rows = ingest.classify_listens(spark.createDataFrame(ODD_ROWS, schemas.PLAYS))
    assert as_multiset(ingest.write_split(rows, f"{tempfile.mkdtemp()}/split").collect()) == as_multiset(rows.collect())
