"""Raw extracts keep every field and stay readable in parallel."""

import os
import tempfile

from riskloom.sources import feeds


def test_an_extract_is_cut_into_files_and_read_back_unchanged(spark, monkeypatch):
    monkeypatch.setattr(feeds, "EXTRACT_ROWS", 10)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "humidity_obs.csv")
    # Made-up rows; names hold line breaks, quotes and nothing.
    names = ["two\nlines", 'a "quoted" name', "", None, " padded "]
    rows = [(str(i), "1", None, "5", "%", names[i % 5], "R", None, None, None, None) for i in range(25)]
    df = spark.createDataFrame(rows, feeds.READING_SCHEMA).coalesce(1)
    assert feeds.write_extract(df, out)
    files = [name for name in os.listdir(out) if name.startswith("part-")]
    assert len(files) == 3 and all(name.endswith(".csv.gz") for name in files)
    back = feeds.read_reading_table(spark, out, "hum", "csv").drop("variable")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
