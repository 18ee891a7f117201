"""CSV loads: text comes back as it was, and a file that does not fit changes no table. The rows are made up."""

import datetime as dt

import pytest

from sparkmart.sources.csv_files import FORMAT, load_csv_tables
from sparkmart.sources.warehouse import Warehouse

COLUMNS = "id int, text string, at timestamp_ntz, good boolean"


def test_csv_round_trip_and_refused_file(spark, tmp_path):
    rows = [(1, ' a "q", \\ \n x\r\n y ', dt.datetime(2024, 1, 2, 3, 4, 5, 678901), True), (2, "#é ", None, None), (3, '"', dt.datetime(1999, 12, 31), False)]
    spark.createDataFrame(rows, COLUMNS).write.options(**FORMAT).csv(str(tmp_path / "right"))
    spark.createDataFrame([("x", "y", "z", "w")], "id string, text string, at string, good string").write.options(**FORMAT).csv(str(tmp_path / "wrong"))
    wh = Warehouse.for_session(spark)
    for _ in range(2):
        table = load_csv_tables(wh, {"things": (str(tmp_path / "right"), COLUMNS)})["things"]
        assert sorted(map(tuple, wh.read(table).collect())) == rows
    with pytest.raises(Exception):
        load_csv_tables(wh, {"things": (str(tmp_path / "wrong"), COLUMNS)})
    assert sorted(map(tuple, wh.read(table).collect())) == rows
