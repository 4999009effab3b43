"""The message archive: copies, stops inside a batch, reruns and merges neither double nor lose a message."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tickerflow.plans.common import messages
from tickerflow.streaming.archive import ARCHIVE_TOPICS_SQL, Archive, archive_topics

HEX_SQL = f"SELECT * REPLACE (hex(key) AS key, hex(value) AS value) FROM ({ARCHIVE_TOPICS_SQL})"


def in_hex(df):
    return df.withColumns({"key": F.hex("key"), "value": F.hex("value")})


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_holds_each_message_once(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(in_hex(archive_topics(spark, folder)), duck(folder), HEX_SQL)


def test_stop_rerun_and_merge(spark, sf_small, tmp_path, monkeypatch):
    landed = messages(spark, sf_small)
    landed.repartition(3).write.parquet(str(tmp_path / "in"))
    archive = Archive(spark, str(tmp_path / "archive"))

    def feed(name):
        source = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        archive.follow(source, name).awaitTermination()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(Archive, "commit", stop)
        with pytest.raises(StreamingQueryException):
            feed("first")
    assert archive.read().count() == 0
    feed("first")
    feed("again")
    assert_same_rows(in_hex(archive.read()), duck(sf_small), HEX_SQL)
    before = archive.read()
    archive.merge()
    archive.merge()
    assert_same_rows(in_hex(archive.read()), duck(sf_small), HEX_SQL)
    assert before.count() == archive.read().count()
    folders = [os.path.dirname(f) for f in archive.read().inputFiles()]
    assert len(folders) == len(set(folders)) == archive.read().select("topic", "day").distinct().count()
