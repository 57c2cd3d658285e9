"""Large workbooks are written and read without holding their rows."""

import weakref

import pyarrow as pa

from meterbook.sinks import workbooks


def _batches(count=40, rows=100):
    """Sorted rows of one workbook: market, number, position, label, quantity; earlier batches must be gone."""
    given = []
    for k in range(count):
        assert sum(batch() is not None for batch in given) <= 2
        places = range(k * rows, (k + 1) * rows)
        batch = pa.RecordBatch.from_pydict(
            {"m": ["US"] * rows, "f": [1] * rows, "_pos": [p + 1 for p in places], "label": [f"c{p // 150}" for p in places], "q": list(places)}
        )
        given.append(weakref.ref(batch))
        yield batch
        del batch


def test_report_workbook_is_written_without_holding_its_rows(scratch):
    write = workbooks._writer(scratch, scratch, ["label", "q"], "Sheet1")
    told = [b.to_pylist() for b in workbooks._each_workbook(write, 2)(_batches())]
    assert [(r["FirstRow"], r["RowCount"]) for rows in told for r in rows] == [(1, 4000)]
