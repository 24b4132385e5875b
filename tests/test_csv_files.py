"""CSV imports on small files written by the tests."""

import datetime as dt

from tickwise.plans import imports


def write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def test_prices_by_header_name(spark, tmp_path):
    files = write(tmp_path / "in", {
        "a.csv": "date,symbol,open,high,low,close,volume\n"
        "2021-01-04,AAA1,10,11,9,10.5,100\n"
        "2021-01-04,AAA1,10,11,9,10.5,100\n"
        "2021-01-05,AAA1,10,11,9,1050,100\n"
        "2021-01-06,AAA1,10,11,9,,100\n"
        "2021-02-30,AAA1,10,11,9,10,100\n"
        "2021-01-07,AAA1,10,9,11,10,100\n"
        "2021-01-08,AAA1,0,11,0,10,100\n",
        "b.csv": 'volume,close,low,high,open,symbol,date\n-1,10,9,11,10,"B, ""b"" ",2021-01-04\n7,10,9,11,10,"B\nb",2021-01-04\n',
    })
    for _ in range(2):
        rows = imports.import_prices(spark, files, str(tmp_path / "out")).collect()
        assert sorted((r.symbol, str(r.date), r.problem or "") for r in rows) == [
            ("AAA1", "2021-01-04", ""),
            ("AAA1", "2021-01-05", "range"),
            ("AAA1", "2021-01-06", "missing"),
            ("AAA1", "2021-01-07", "range"),
            ("AAA1", "2021-01-08", "sign"),
            ("AAA1", "None", "missing"),
            ("B\nb", "2021-01-04", ""),
            ('B, "b" ', "2021-01-04", "sign"),
        ]
        panel = spark.read.parquet(str(tmp_path / "out/daily_prices.parquet")).orderBy("symbol").collect()
        assert [tuple(r) for r in panel] == [
            (dt.date(2021, 1, 4), "AAA1", 10.0, 11.0, 9.0, 10.5, 100),
            (dt.date(2021, 1, 4), "B\nb", 10.0, 11.0, 9.0, 10.0, 7),
        ]
        assert spark.read.parquet(str(tmp_path / "out/quarantine.parquet")).count() == 6
