"""Writers and readers: codecs, save modes, partition folders and lossless CSV."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from fleetlake.plans import loads
from fleetlake.schema import RAW_LINES
from fleetlake.sinks.files import read_dataset, write_dataset
from tests.builders import raw_frame


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="fleetlake-test-")


def test_csv_round_trip_is_lossless(spark, folder):
    # Awkward values made up for this test.
    texts = ["plain", "a,b", 'say "hi"', "back\\slash", "  padded  ", "", "x" * 9000, "nul\x00byte",
             "multi\nline", "tab\tand ünïcödé", "\\N-looking but quoted?"]
    df = spark.createDataFrame([("f.json", i, s) for i, s in enumerate(texts)], RAW_LINES)
    path = os.path.join(folder, "csv")
    write_dataset(df, path, "csv")
    assert all(p.endswith(".csv.gz") for p in glob.glob(os.path.join(path, "part-*")))
    back = read_dataset(spark, path, "csv", schema=RAW_LINES)
    assert sorted(back.collect()) == sorted(df.collect())
    first = os.path.join(folder, "csv-header")
    write_dataset(df.limit(1), first, "csv", compression="none")
    for part in glob.glob(os.path.join(first, "part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().strip() == "source_file,line_no,line"


@pytest.mark.parametrize("fmt,codec,suffix", [
    ("parquet", None, ".snappy.parquet"), ("parquet", "gzip", ".gz.parquet"),
    ("parquet", "zstd", ".zstd.parquet"), ("json", None, ".json"), ("json", "gzip", ".json.gz"),
    ("orc", "gzip", ".zlib.orc"), ("csv", "none", ".csv")])
def test_codecs_reach_the_files(spark, folder, fmt, codec, suffix):
    df = raw_frame(spark, ["{}", '{"a":1}'])
    path = os.path.join(folder, "out")
    write_dataset(df, path, fmt, compression=codec)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert parts and all(p.endswith(suffix) for p in parts), parts
    assert read_dataset(spark, path, fmt, schema=RAW_LINES).count() == 2


def test_save_modes(spark, folder):
    df = raw_frame(spark, ["{}", "{}", "[]"])
    path = os.path.join(folder, "modes")
    write_dataset(df, path)
    with pytest.raises(AnalysisException):
        write_dataset(df, path)
    write_dataset(df, path, mode="append")
    assert read_dataset(spark, path).count() == 6
    write_dataset(df, path, mode="overwrite")
    assert read_dataset(spark, path).count() == 3
    write_dataset(df.limit(1), path, mode="ignore")
    assert read_dataset(spark, path).count() == 3


def test_partitioned_write_with_null_and_case(spark, folder):
    df = spark.createDataFrame([("Org", 1), ("org", 2), (None, 3)], "organization_id string, n int")
    path = os.path.join(folder, "parts")
    write_dataset(df, path, partition_columns=["organization_id"])
    names = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "organization_id=*")))
    assert names == ["organization_id=Org", "organization_id=__HIVE_DEFAULT_PARTITION__",
                     "organization_id=org"]
    back = read_dataset(spark, path, schema="n int, organization_id string")
    assert sorted(back.collect(), key=lambda r: r.n) == [(1, "Org"), (2, "org"), (3, None)]


def test_extra_options_pass_through(spark, folder):
    df = spark.createDataFrame([("a", 1)], "x string, n int")
    path = os.path.join(folder, "semi")
    write_dataset(df, path, "csv", compression="none", sep=";")
    data = []
    for part in glob.glob(os.path.join(path, "part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "x;n"
        data += lines[1:]
    assert data == ["a;1"]


def test_land_raw_rerun_replaces(spark, folder):
    raw = raw_frame(spark, [("2024-03-01-00-000.json", "{}"), ("2024-03-01-00-001.json", ""),
                            ("2024-03-02-00-000.json", "x")])
    target = os.path.join(folder, "raw")
    loads.land_raw(raw, target)
    loads.land_raw(raw, target)
    landed = loads.read_landed(spark, target)
    assert landed.count() == 3
    assert {r.load_day.isoformat() for r in landed.collect()} == {"2024-03-01", "2024-03-02"}
    loads.land_raw(raw.where("source_file = '2024-03-01-00-001.json'"), target)
    assert loads.read_landed(spark, target).count() == 3


def test_texts_like_the_null_mark_survive_csv(spark, folder):
    texts = ["\\N", "\\\\N", "N", None, "", "\\N\n", "a\\N", "\\", '"\\N"', "\\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    path = os.path.join(folder, "marks")
    write_dataset(df, path, "csv")
    back = read_dataset(spark, path, "csv", schema="n int, text string")
    assert [r.text for r in sorted(back.collect())] == texts
