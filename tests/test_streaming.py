import datetime as dt
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.oracle import rows_of
from wayfare.operators import  passengers
from wayfare.streaming.histories import HistoryStream, Journeys, Silences


def _sorted(df):
    return sorted(rows_of(df), key=repr)


@pytest.fixture(scope="module")
def deliveries(sf0001, tmp_path_factory):
    """The sf0.001 ticket rows shuffled and cut into six arrival files."""
    table = pq.read_table(os.path.join(sf0001, "tickets.parquet"))
    order = np.random.default_rng(11).permutation(table.num_rows)
    staged = tmp_path_factory.mktemp("staged")
    names = []
    for i, chunk in enumerate(np.array_split(order, 6)):
        name = f"arrival-{i}.parquet"
        pq.write_table(table.take(chunk), staged / name)
        names.append(name)
    return staged, names


def _arrive(staged, names, inbox):
    for n in names:
        shutil.copy(staged / n, inbox / n)


def test_histories_are_worked_out_without_python(spark):
    days = spark.sql("select 1L as id, array(date'2020-05-01', date'2020-01-01', date'2020-03-01', date'2020-03-02') as history")
    found = Silences().derived(days)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    day = dt.date
    # 60 days without a trip are no silence, so the one between January and March is not reported.
    assert [tuple(r) for r in found.first().found] == [(day(2020, 5, 1), day(2020, 6, 30), None)]


def test_histories_need_no_state_in_memory(spark, deliveries, tmp_path):
    """Histories lie in files, so that they may outgrow the executors: the stream itself keeps no state."""
    staged, names = deliveries
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _arrive(staged, names[:1], inbox)
    for kind in (Journeys(), Silences()):
        state = tmp_path / type(kind).__name__
        HistoryStream(str(state), kind).run(spark, str(inbox))
        assert not (state / "_checkpoint" / "state").exists()
        assert (state / "histories" / "batch_id=0").is_dir()
