"""The order of a load's statements, on a stand-in for the database that keeps tables as lists."""

import re

import pytest

from meterbook.sinks.database import TableExists, load_report_table


class Tables:
    """Runs the statements of a load on lists of rows; ``fails`` names the step that breaks off."""

    def __init__(self, tables=None, url="jdbc:mysql://host/db", fails=""):
        self.tables, self.url, self.fails, self.log = dict(tables or {}), url, fails, []

    def _step(self, text):
        self.log.append(text)
        if self.fails and self.fails in text:
            raise RuntimeError(self.fails)

    def has_table(self, table):
        return table in self.tables

    def run(self, *statements):
        before = dict(self.tables)
        try:
            for statement in statements:
                self._step(statement)
                if made := re.match(r"CREATE TABLE (\w+)", statement):
                    self.tables[made[1]] = []
                elif gone := re.match(r"DROP TABLE (\w+)", statement):
                    del self.tables[gone[1]]
                for old, new in re.findall(r"(\w+) (?:RENAME )?TO (\w+)", statement):
                    assert new not in self.tables
                    self.tables[new] = self.tables.pop(old)
        except RuntimeError:
            self.tables = before
            raise

    def append(self, rows, table):
        found = rows.collect()
        self.tables[table] += found[:1]
        self._step("append")
        self.tables[table] += found[1:]

    def count(self, table):
        return len(self.tables[table])


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([(1, "a"), (2, "b")], "id long, Region string")


@pytest.mark.parametrize("url", ["jdbc:mysql://host/db", "jdbc:postgresql://host/db"])
def test_a_load_shows_all_rows_at_once_and_keeps_the_replaced_table(rows, url):
    own = Tables(url=url)
    assert load_report_table(rows, own, "report") == 2
    assert [len(t) for t in own.tables.values()] == [2] and list(own.tables) == ["report"]
    with pytest.raises(TableExists):
        load_report_table(rows, own, "report")
    assert len(own.log) == 3
    load_report_table(rows.limit(1), own, "report", replace=True)
    kept = [name for name in own.tables if name != "report"]
    assert len(own.tables["report"]) == 1 and [len(own.tables[name]) for name in kept] == [2]
    create, append, *publish = own.log[3:]
    assert create.startswith("CREATE TABLE report_new_") and "Region VARCHAR(255) NOT NULL, PRIMARY KEY (id)" in create
    assert append == "append" and len(publish) == (1 if "mysql" in url else 2)


@pytest.mark.parametrize("fails", ["CREATE", "append", "RENAME"])
@pytest.mark.parametrize("before", [{}, {"report": ["old row"]}])
def test_a_failed_load_leaves_the_old_table_as_it_was(rows, fails, before):
    own = Tables(before, fails=fails)
    with pytest.raises(RuntimeError):
        load_report_table(rows, own, "report", replace=True)
    assert own.tables == before
