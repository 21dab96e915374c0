"""Document sources: Parquet and JSON landings read the same; malformed JSON fails."""

from __future__ import annotations

import pytest

from showlake.plans.history import Documents, extraction_history
from showlake.sources.documents import DOCUMENT_KINDS, document_path, load_documents
from tests.fixtures import documents, write_landing


def _as_json_landing(spark, parquet_landing: str, json_landing: str) -> None:
    for kind in DOCUMENT_KINDS:
        spark.read.parquet(document_path(parquet_landing, kind)).write.mode("overwrite").option(
            "ignoreNullFields", "false"
        ).json(document_path(json_landing, kind, "json"))


def test_json_landing_matches_parquet(spark, tmp_path):
    pq = write_landing(spark, str(tmp_path / "pq"), documents(), documents())
    js = str(tmp_path / "js")
    _as_json_landing(spark, pq, js)
    a = extraction_history(Documents.load(spark, pq))
    b = extraction_history(Documents.load(spark, js, fmt="json"))
    for x, y in zip(a, b):
        assert sorted(map(tuple, x.collect()), key=str) == sorted(map(tuple, y.collect()), key=str)


def test_malformed_json_document_fails(spark, tmp_path):
    folder = tmp_path / "series_docs"
    folder.mkdir()
    # A made-up, deliberately broken document: the season count is not a number.
    (folder / "part.json").write_text('{"series_id": 1, "run_date": "2024-01-15", "number_of_seasons": "many"}\n')
    with pytest.raises(Exception) as err:
        load_documents(spark, str(tmp_path), "series_docs", fmt="json").collect()
    assert "FAILFAST" in str(err.value) or "Malformed" in str(err.value) or "MALFORMED" in str(err.value)


def test_run_date_keeps_one_day(spark, small):
    df = load_documents(spark, small, "series_docs", "2024-03-01")
    assert {r.run_date.isoformat() for r in df.select("run_date").distinct().collect()} <= {"2024-03-01"}


def test_unknown_kind_is_rejected(spark, small):
    with pytest.raises((KeyError, ValueError)):
        load_documents(spark, small, "movie_docs")


def test_partitioned_landing_prunes_days(spark, tmp_path):
    from tests.fixtures import RUN
    import datetime as dt

    nxt = RUN + dt.timedelta(days=1)
    pq = write_landing(spark, str(tmp_path / "pq"), documents(), documents(run_date=nxt))
    folder = str(tmp_path / "dir")
    for kind in DOCUMENT_KINDS:
        spark.read.parquet(document_path(pq, kind)).write.partitionBy("run_date").parquet(
            document_path(folder, kind, "parquet_dir")
        )
    docs = Documents.load(spark, folder, nxt, fmt="parquet_dir")
    episodes, _ = extraction_history(docs)
    assert episodes.count() == 5
    plan = docs.detail_rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
