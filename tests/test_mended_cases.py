"""Cases that only odd inputs bring up: credits alone, constant revenue, ties, mixed layouts, folder tables."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import types as T

from mixcast.operators.carryover import decay_search
from mixcast.operators.saturation import marginal_returns
from mixcast.plans import ingest_jobs

TWO_COLUMNS = T.StructType([T.StructField("series_id", T.LongType()), T.StructField("tv_spend", T.DoubleType())])


def test_marginal_returns_without_positive_spend(spark):
    df = spark.createDataFrame([(1, -5.0), (1, 0.0), (2, 1.0), (2, 3.0)], "series_id long, tv_spend double")
    got = {r.series_id: r.marginal_return for r in marginal_returns(df, columns=["tv_spend"]).collect()}
    assert got[1] <= 0 and got[2] is not None


@pytest.mark.parametrize(("revenue", "decay", "size"), [([228980.69] * 9, 0.5, 0.0), ([1.0, 7.0], 0.1, 1.0)])
def test_decay_search_constant_revenue_and_ties(spark, revenue, decay, size):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(weeks=i), float(3 + i * i % 5), y) for i, y in enumerate(revenue)]
    df = spark.createDataFrame(rows, "series_id long, week_start date, tv_spend double, revenue double")
    row = decay_search(df, columns=["tv_spend"]).first()
    assert row.optimal_decay == pytest.approx(decay) and abs(row.correlation) == pytest.approx(size)


def workbook(path, rows):
    """A workbook with one plain sheet, made up for the test."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = "".join(f"<row>{''.join(f'<c t=\"inlineStr\"><is><t>{v}</t></is></c>' for v in r)}</row>" for r in rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="Sheet1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')


@pytest.mark.parametrize(("table", "stream", "batch"), [
    ("media_weeks", ingest_jobs.run_stream_panel_latest, ingest_jobs.run_clean_panel),
    ("spend_lines", ingest_jobs.run_stream_spend_rollup, ingest_jobs.run_weekly_channel_spend),
])
def test_streams_read_folder_tables(spark, data_root, tmp_path, table, stream, batch):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got, expected = stream(spark, str(tmp_path)), batch(spark, str(tmp_path))
    columns = [c for c in expected.columns if c in got.columns]
    assert got.count() == expected.count() > 0
    assert got.select(columns).exceptAll(expected.select(columns)).count() == 0


def test_decay_search_takes_little_more_memory_than_its_histories():
    """Made-up histories, some without values; a row never becomes a Python object."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from mixcast.operators.carryover import DECAY_GRID, _decay_batches, _grid_correlations

    x, y = np.random.default_rng(1).uniform(1, 9, (2, 300, 500))
    rows = pa.StructArray.from_arrays([pa.array(np.arange(x.size)), pa.array(x.ravel()), pa.array(y.ravel())], ["d", "x", "y"])
    histories = pa.ListArray.from_arrays(pa.array([0, *range(0, x.size + 1, 500)], pa.int32()), rows)
    batch = pa.record_batch([pa.array(range(301)), pa.array(["tv"] * 301), histories], ["series_id", "channel", "_rows"])
    tracemalloc.start()
    (found,) = _decay_batches(iter([batch.slice(0, 301)]), ["series_id"], DECAY_GRID)
    assert tracemalloc.get_traced_memory()[1] < 2 * batch.nbytes
    tracemalloc.stop()
    assert found.to_pylist()[0] == {"series_id": 0, "channel": "tv", "optimal_decay": 0.5, "correlation": 0.0}
    best = _grid_correlations(x[7], y[7], np.array(DECAY_GRID))
    assert found["correlation"][8].as_py() == best[np.argmax(np.abs(best))]
    (part,) = _decay_batches(iter([batch.slice(8, 2)]), ["series_id"], DECAY_GRID)
    assert part.to_pylist() == found.slice(8, 2).to_pylist()
