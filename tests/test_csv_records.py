"""A CSV file that many tasks share gives the records that a reader of the whole file finds."""

import csv
import random

import pytest

from wardflow.sources.csv import read_csv, read_records, write_csv

SIZE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in (SIZE, "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "97")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


# Made up for the test: values with quotes, commas and line breaks, some longer than several blocks.
def values(n, seed):
    rng = random.Random(seed)
    pieces = ['"', ",", "\n", "\n\n", "\r\n", '""', "é", "word ", "NULL ", " "]
    return [(i, "".join(rng.choices(pieces, k=rng.choice((0, 1, 3, 8, 8, 200))))) for i in range(n)]


@pytest.mark.parametrize("seed", range(4))
def test_blocks_cut_no_record(spark, tmp_path, small_blocks, seed):
    folder = tmp_path / "files"
    folder.mkdir()
    rows = values(150, seed)
    for name, part in (("a", rows[:100]), ("b", rows[100:])):
        with open(folder / name, "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n" if seed % 2 else "\r\n").writerows(part)
    records = read_records(spark, str(folder))
    assert spark.read.text(str(folder)).rdd.getNumPartitions() > 20
    found = [next(csv.reader([r.value])) if "\n" not in r.value else next(csv.reader(r.value.splitlines(keepends=True))) for r in records.collect()]
    assert sorted((int(i), text) for i, text in found) == rows


def test_round_trip_over_many_blocks(spark, tmp_path, small_blocks):
    df = spark.createDataFrame([(i, text + "|") for i, text in values(120, 9)] + [(500, None), (501, "")], "id long, text string")
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_bad_lines_fail(spark, tmp_path, small_blocks):
    good = "".join(f'{i},"a\nb"\n' for i in range(100))
    schema = spark.createDataFrame([], "id long, text string").schema
    for name, bad in {"short": "7\n", "long": "7,a,b\n", "text": "x,a\n", "unclosed": '7,"a\n'}.items():
        (tmp_path / name).write_text(good + bad + good[: 0 if name == "unclosed" else None])
        with pytest.raises(Exception):
            read_csv(spark, str(tmp_path / name), schema).collect()
